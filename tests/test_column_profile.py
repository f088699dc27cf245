"""Tests that column profiling deduplicates repeated strings per week while keeping daily counts exact."""

from datetime import date

from tests.builders import day, make_df
from tests.comparing import assert_same_rows
from tests.plans import count_shuffled_rows
from trendlens.audits.fact_table import profile_columns


def test_strings_repeated_across_days_are_deduplicated_before_shuffle(spark, tmp_path):
    rows = [
        (day(offset), f"title {video}") for offset in range(28) for video in range(100)
    ]
    make_df(spark, "extract_date date, title string", rows).coalesce(1).write.parquet(
        f"{tmp_path}/titles"
    )
    profile_df = profile_columns(spark.read.parquet(f"{tmp_path}/titles"))
    assert 0 < count_shuffled_rows(profile_df) < len(rows) / 2
    assert_same_rows(
        profile_df, [(day(offset), "title", 100, 0, 0, 100) for offset in range(28)]
    )


def test_counts_null_empty_and_distinct_values_per_date(spark):
    pre_epoch = date(1969, 12, 31)
    rows = [(day(0), "a", ["x", None], 1)] * 2 + [
        (day(0), "", [None, "x"], None),
        (day(0), " ", [], 1),
    ]
    rows += [
        (day(2), "a", None, 2),
        (day(2), None, [""], 3),
        (None, "a", [], None),
        (pre_epoch, None, None, 0),
    ]
    profile_df = profile_columns(
        make_df(
            spark,
            "extract_date date, title string, tags array<string>, views bigint",
            rows,
        )
    )
    expected = {
        day(0): [("title", 4, 0, 1, 3), ("tags", 4, 0, 1, 3), ("views", 4, 1, 0, 1)],
        day(2): [("title", 2, 1, 0, 1), ("tags", 2, 1, 0, 1), ("views", 2, 0, 0, 2)],
        None: [("title", 1, 0, 0, 1), ("tags", 1, 0, 1, 1), ("views", 1, 1, 0, 0)],
        pre_epoch: [("title", 1, 1, 0, 0), ("tags", 1, 1, 0, 0), ("views", 1, 0, 0, 1)],
    }
    assert_same_rows(
        profile_df,
        [
            (extract_date, *stats)
            for extract_date, columns in expected.items()
            for stats in columns
        ],
    )


def test_handles_numeric_only_and_empty_input(spark):
    schema = "extract_date date, views bigint"
    assert_same_rows(
        profile_columns(make_df(spark, schema, [(day(0), 7)])),
        [(day(0), "views", 1, 0, 0, 1)],
    )
    assert profile_columns(make_df(spark, f"{schema}, title string", [])).isEmpty()
