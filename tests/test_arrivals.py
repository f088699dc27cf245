"""Tests for arrival predictions and their shuffle behaviour, using synthetic charts."""

from tests.builders import make_fact, make_df
from tests.comparing import assert_same_rows
from tests.plans import get_plan_lines
from trendlens.models.arrivals import predict_arrivals
from trendlens.schemas import FACT


def test_sums_rates_without_extra_shuffle_and_breaks_ties_by_smallest_id(spark):
    rows = [
        make_fact(0, country, f"shared {video}")
        for country in ("IE", "GB")
        for video in range(20)
    ]
    rows += [make_fact(0, "KE", f"local {video}") for video in range(60)]
    rows += [
        make_fact(5, "GB", "z"),
        *(make_fact(5, "KE", video) for video in "cba"),
        make_fact(8, "IE", "z"),
    ]
    predictions_df = predict_arrivals(make_df(spark, FACT, rows), k=2)
    plan_lines = get_plan_lines(predictions_df)
    partial_sum_parents = [
        parent
        for parent, line in zip(plan_lines, plan_lines[1:])
        if "partial_sum" in line and "rate" in line
    ]
    assert partial_sum_parents and not any(
        "Exchange" in line for line in partial_sum_parents
    )
    expected = [
        ("IE", 1, "z", True),
        ("IE", 2, "a", False),
        ("GB", 1, "a", False),
        ("GB", 2, "b", False),
    ]
    assert_same_rows(predictions_df, [*expected, ("KE", 1, "z", False)])
