"""Streaming aggregations over chart facts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.dates import week_start
from trendlens.functions.measures import engagement_measures
from trendlens.operators.facts import filter_not_null
from trendlens.operators.summaries import channel_summary
from trendlens.schemas import (
    APPEARANCE_KEY,
    BIGINT,
    DATE,
    ENGAGEMENT_MEASURES,
    TEXT,
    record,
)
from trendlens.sources.dataset import stream_table
from trendlens.sources.parts import BucketedTable
from trendlens.sources.tables import DatedTable
from trendlens.streaming.runs import StreamRun, upsert_stream, recompute_affected_keys
from trendlens.workspace import new_scratch_path

VIEW_MILESTONES = (100_000, 1_000_000, 10_000_000, 100_000_000)

WEEKLY_SUMMARY = record(
    country_code=TEXT, week=DATE, observations=BIGINT, **ENGAGEMENT_MEASURES
)


def track_channel_summary(
    facts: DataFrame, target: BucketedTable, run: StreamRun
) -> StreamingQuery:
    """Incrementally update the channel summary to match a batch aggregation of all facts received.

    If the source's date partitions get overwritten, use :func:`trendlens.streaming.daily.start_summary_refresh_stream`.
    """
    return upsert_stream(channel_summary(facts), ["channel_name"], target, run)


def weekly_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the target table for :func:`track_weekly_summary`, partitioned by week."""
    return DatedTable(spark, path, WEEKLY_SUMMARY, "week")


def track_weekly_summary(
    facts: DataFrame, target: DatedTable, run: StreamRun
) -> StreamingQuery:
    """Aggregate views and likes by country and week, deduplicating identical rows from repeated loads."""

    def aggregate_weekly(observations: DataFrame) -> DataFrame:
        by_country_week = observations.groupBy("country_code", "week")
        return by_country_week.agg(
            F.count("*").alias("observations"), *engagement_measures()
        )

    week = week_start("extract_date").alias("week")
    observations = facts.select(*APPEARANCE_KEY, "views", "likes", week)
    return recompute_affected_keys(
        observations, "country_code", aggregate_weekly, target, run
    )


def track_milestones(
    facts: DataFrame, target: BucketedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert one row per video and milestone, with the date reached and the days since first appearance.

    State holds one minimum per video and milestone, so it stays small and late rows simply update it.
    """

    def get_first_crossing(milestone: int) -> Column:
        date_asc_views_desc = F.struct(
            "extract_date",
            F.negative("views").alias("negated_views"),
            F.lit(milestone).cast("bigint").alias("milestone"),
        )
        return F.min(F.when(F.col("views") >= milestone, date_asc_views_desc))

    crossings = F.array_compact(F.array(*map(get_first_crossing, VIEW_MILESTONES)))
    milestones = (
        filter_not_null(facts, "video_id", "views")
        .groupBy("video_id")
        .agg(F.min("extract_date").alias("first_date"), crossings.alias("passings"))
        .select("video_id", "first_date", F.inline("passings"))
        .select(
            "video_id",
            "milestone",
            F.col("extract_date").alias("reached_on"),
            F.negative("negated_views").alias("views"),
            F.datediff("extract_date", "first_date").alias("days_to_reach"),
        )
    )
    return upsert_stream(milestones, ["video_id", "milestone"], target, run)


def stream_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel summary, updated per micro-batch instead of rebuilt daily.

    The final result matches a batch summary of the full table, regardless of arrival order.
    """
    facts = stream_table(spark, data_dir, "chart_facts")
    run_dir = new_scratch_path(spark, "stream")
    target = BucketedTable(spark, f"{run_dir}/channels")
    track_channel_summary(facts, target, StreamRun(run_dir)).awaitTermination()
    return target.read()


def stream_weekly_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly metrics by country, assigning late-arriving charts to the week of their extract date.

    One row per country and week. Facts are deduplicated on date, country, video, views and likes,
    including across micro-batches.
    """
    facts = stream_table(spark, data_dir, "chart_facts")
    run_dir = new_scratch_path(spark, "stream")
    target = weekly_table(spark, f"{run_dir}/weeks")
    track_weekly_summary(facts, target, StreamRun(run_dir)).awaitTermination()
    return target.read()


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which videos first reached 100K, 1M, 10M and 100M views.

    One row per video and milestone, with the video's maximum view count on that date. A milestone is
    retained even if the view count later drops.
    """
    facts = stream_table(spark, data_dir, "chart_facts")
    run_dir = new_scratch_path(spark, "stream")
    target = BucketedTable(spark, f"{run_dir}/milestones")
    track_milestones(facts, target, StreamRun(run_dir)).awaitTermination()
    return target.read()
