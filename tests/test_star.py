"""Tests for the number of fact table scans needed to build the star schema."""

from tests.builders import day, make_fact, make_df
from tests.comparing import assert_same_rows
from trendlens.plans import star
from trendlens.schemas import FACT


def test_latest_day_is_scanned_once_and_preserves_nulls_and_duplicates(
    spark, monkeypatch
):
    rows = [
        make_fact(0, "IE", "a", title="old", views=1),
        make_fact(1, "NO", "a", title="old", views=2),
        make_fact(0, "IE", None),
    ]
    rows += [make_fact(1, "IE", "a", title="")] * 2 + [
        make_fact(1, None, None),
        make_fact(1, "IE", "undated", extract_date=None),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        star,
        "read_facts",
        lambda *_: make_df(spark, FACT, rows).coalesce(1).mapInArrow(count_rows, FACT),
    )
    expected = [
        ("a", None, "old", 2, 2, day(0), day(1), 2),
        ("a", None, "", 2, 1, day(1), day(1), None),
        (None, None, None, 2, 1, day(0), day(1), None),
    ]
    assert_same_rows(star.build_star_schema(spark, "unused"), expected)
    # At most four scans: one for the dates, two for the history and one for the latest day.
    assert 0 < rows_read.value <= 4 * len(rows)
