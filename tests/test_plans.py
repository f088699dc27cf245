"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import day, make_fact, make_df
from trendlens.audits import raw_zone
from trendlens.operators import fetches, snapshots
from trendlens.reports.channels import reach
from trendlens.reports.charts import composition, movement
from trendlens.reports.tags import popularity
from trendlens.reports.videos import engagement, history, stays
from trendlens.schemas import FACT
from trendlens.sources.dataset import read_facts, read_pages, read_snapshots
from trendlens.sources.tables import DatedTable


def plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_scanned_fields(df: DataFrame) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan(df))))
    )


@pytest.mark.parametrize(
    "report",
    [
        raw_zone.lateness,
        raw_zone.duration_table,
        movement.position_moves,
        engagement.engagement_by_length,
    ],
)
def test_snapshot_reports_prune_text_columns(spark, small_dir, report):
    assert not get_scanned_fields(report(read_snapshots(spark, small_dir))) & {
        "title",
        "description",
        "tags",
    }


@pytest.mark.parametrize(
    "report", [movement.most_viewed, reach.monthly_leaders, popularity.weekly_risers]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, report):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan(report(read_facts(spark, small_dir)))
    )


@pytest.mark.parametrize(
    "report",
    [
        stays.lifetimes,
        stays.streaks,
        stays.survival_by_category,
        history.view_gains,
        movement.turnover,
        composition.weekly_category_shares,
        composition.rolling_views,
        reach.reach,
        reach.concentration,
        popularity.tag_reach,
    ],
)
def test_reports_avoid_single_partition_cross_joins_and_python_udfs(
    spark, small_dir, report
):
    report_df = report(read_facts(spark, small_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan(report_df))
    assert "description" not in get_scanned_fields(report_df)


def test_deduplication_shuffles_only_duplicate_request_bodies(spark, medium_dir):
    requests = read_pages(spark, medium_dir)
    deduplicated_df = fetches.deduplicate_requests(requests)
    assert plan(deduplicated_df).count("hashpartitioning") == 1
    assert re.search(
        r"Exchange.*\n.*HashAggregate.*\n.*BroadcastHashJoin LeftSemi",
        plan(deduplicated_df),
    )
    assert deduplicated_df.count() == requests.distinct().count() < requests.count()


def test_date_filter_prunes_fact_table_partitions(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path))
    table.append(
        make_df(spark, FACT, [make_fact(0, "IE", "a"), make_fact(1, "IE", "b")])
    )
    filtered_df = table.read().where(F.col("extract_date") == day(1))
    assert re.search(r"PartitionFilters: \[.*2024-01-02", plan(filtered_df))
