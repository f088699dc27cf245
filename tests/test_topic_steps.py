"""Tests for the topic model steps that process every term of every video. All text is synthetic."""

import pytest

from tests.builders import make_fact, make_df
from tests.comparing import assert_same_rows
from tests.plans import get_plan_lines
from trendlens.models import terms, topics
from trendlens.operators.overlaps import frequent_pairs
from trendlens.schemas import FACT


def test_unedited_video_has_one_term_list_and_edited_video_has_no_duplicate_terms(
    spark,
):
    rows = [
        make_fact(offset, "IE", "same", title="red red fox", tags=["Fox"])
        for offset in range(2)
    ]
    rows += [
        make_fact(0, "IE", "edited", title="old owl"),
        make_fact(1, "IE", "edited", title="new owl"),
        make_fact(0, "IE", "mute"),
    ]
    term_lists = terms.term_lists(make_df(spark, FACT, rows), "title")
    assert term_lists.where("video_id = 'same'").count() == 1
    expected = {"same": ["red", "fox", "#fox"], "edited": ["old", "new", "owl"]}
    assert_same_rows(
        terms.explode_terms(term_lists),
        [
            (video, term)
            for video, video_terms in expected.items()
            for term in video_terms
        ],
    )


def test_frequent_pairs_avoids_python_udfs_for_small_groups(spark):
    values_by_member = {"a": [1, 5, 2], "b": [3, 4, 2], "c": [0]}
    rows = [
        (group, member, value)
        for member, values in values_by_member.items()
        for group, value in enumerate(values)
    ]
    pairs = frequent_pairs(
        make_df(spark, "group int, member string, value int", rows), 2
    )
    assert not any("InArrow" in line for line in get_plan_lines(pairs))
    assert_same_rows(pairs, [("a", "b", 3, 1, 1, 1)])


@pytest.mark.parametrize("common_share", [0.0, 0.5, 2.0])
def test_topic_assignment_is_independent_of_common_term_threshold(
    spark, monkeypatch, common_share
):
    monkeypatch.setattr(topics, "_COMMON_SHARE", common_share)
    video_terms = [
        ("both", "common"),
        ("both", "rare"),
        ("one", "common"),
        ("seed", "faint"),
        ("none", "faint"),
    ]
    weights = [
        ("x", "common", 90, 1.0, 1.0),
        ("y", "rare", 1, 1.0, 1.5),
        ("z", "faint", 1, 0.01, 9.0),
    ]
    assignments = topics._assign_topics(
        make_df(spark, "video_id string, term string", video_terms),
        make_df(
            spark,
            "topic string, term string, count bigint, of_term double, weight double",
            weights,
        ),
        make_df(spark, "video_id string, topic string", [("seed", "w")]),
    )
    assert_same_rows(assignments, [("both", "y"), ("one", "x"), ("seed", "w")])
