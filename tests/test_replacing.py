"""Tests for how ``replace_charts`` partitions its work across tasks."""

from pyspark.sql import functions as F

from tests.builders import day, make_fact, make_df, make_snapshot
from tests.comparing import assert_same_rows
from tests.plans import RecordingTable, get_plan_lines
from trendlens.plans.repair import replace_charts
from trendlens.schemas import CHART_KEY, FACT, SNAPSHOT


def test_retained_facts_are_partitioned_by_week_without_join(spark):
    existing_facts = [
        make_fact(offset, country, "old")
        for offset in range(21)
        for country in ("IE", "NO", "NO")
    ]
    table = RecordingTable(make_df(spark, FACT, existing_facts))
    replace_charts(
        make_df(
            spark, SNAPSHOT, [make_snapshot(offset, "IE", []) for offset in range(21)]
        ),
        table,
    )
    assert not any("Join" in line for line in get_plan_lines(table.written))
    assert_same_rows(
        table.written.select(*CHART_KEY),
        [(day(offset), "NO") for offset in range(21)] * 2,
    )
    partition_dates = set(
        table.written.select(F.spark_partition_id(), "extract_date").collect()
    )
    assert (
        max(
            sum(partition == other for other, _ in partition_dates)
            for partition, _ in partition_dates
        )
        <= 7
    )


def test_snapshots_are_repartitioned_by_chart_key_before_join(spark):
    table = RecordingTable(
        make_df(spark, FACT, [make_fact(0, "IE", "old"), make_fact(0, "NO", "old")])
    )
    snapshots = make_df(
        spark,
        SNAPSHOT,
        [make_snapshot(0, "IE", ["new"]), make_snapshot(0, "NO", ["unwanted"])],
    )
    replace_charts(
        snapshots,
        table,
        make_df(spark, FACT, [make_fact(0, "IE", None)] * 2).select(*CHART_KEY),
    )
    lines = get_plan_lines(table.written)
    join_index = next(index for index, line in enumerate(lines) if "Join" in line)
    assert any(
        "country_code" in line and "REPARTITION_BY_COL" in line
        for line in lines[join_index:]
    )
    assert_same_rows(
        table.written.select("country_code", "video_id"), [("IE", "new"), ("NO", "old")]
    )
