"""Tests of the shuffles in each iteration of the influence ranking."""

import pytest

from tests.builders import make_fact, make_df
from tests.plans import find_shuffles
from trendlens.reports.countries import influence
from trendlens.schemas import FACT
from trendlens.workspace import materialize_as_table


def test_iteration_shuffles_only_per_country_sums(spark, monkeypatch):
    iteration_shuffles = []

    def record_shuffles(df):
        if "score_1" in df.columns:
            iteration_shuffles.append(
                [line for line in find_shuffles(df) if "ENSURE_REQUIREMENTS" in line]
            )
        return materialize_as_table(df)

    monkeypatch.setattr(influence, "materialize_as_table", record_shuffles)
    facts_df = make_df(
        spark,
        FACT,
        [make_fact(0, "IE", "old"), make_fact(1, "IE", "a"), make_fact(2, "NO", "a")],
    )
    scores = {
        row.country_code: row.score
        for row in influence.influence_scores(facts_df).collect()
    }
    assert scores == pytest.approx({"IE": 37 / 57, "NO": 20 / 57}, rel=1e-8)
    assert iteration_shuffles and all(
        len(shuffles) == 1 and "hashpartitioning(country_code" in shuffles[0]
        for shuffles in iteration_shuffles
    )
