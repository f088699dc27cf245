"""Streaming jobs that consume an archive in which each snapshot arrives exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.responses import select_video_fields
from trendlens.operators.snapshots import chart_entries, to_facts, with_valid_dates
from trendlens.schemas import APPEARANCE_KEY
from trendlens.sources.dataset import stream_table
from trendlens.sources.parts import BucketedTable
from trendlens.sources.tables import DatedTable
from trendlens.streaming.runs import StreamRun, upsert_stream
from trendlens.workspace import new_scratch_path

_RECENCY_ORDER = ["extract_date", "written_at", "object_key"]


def start_fact_stream(
    snapshots: DataFrame, fact_table: DatedTable, run: StreamRun
) -> StreamingQuery:
    """Append each snapshot's facts exactly once, regardless of how late it arrives.

    Spark's file sink logs committed files in the table directory, and readers see only those files,
    so the table must have no other writer. For the raw zone, where documents are
    overwritten, use :func:`trendlens.streaming.daily.start_fact_load_stream`.
    """
    writer = (
        to_facts(snapshots)
        .writeStream.format("parquet")
        .partitionBy(fact_table.date_column)
    )
    return run.start(writer.option("path", fact_table.path))


def track_current_charts(
    snapshots: DataFrame, target: BucketedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert the entries of each country's latest non-empty chart; an older chart never overwrites it.

    All rows for a country are replaced together, so a shorter chart leaves no stale entries.
    """
    projected_videos = select_video_fields(
        F.col("videos"), "video_id", "title", "channel_name"
    )
    latest_charts = (
        with_valid_dates(snapshots)
        .select("country_code", *_RECENCY_ORDER, projected_videos.alias("videos"))
        .where(F.array_size("videos") > 0)
        .groupBy("country_code")
        .agg(F.max(F.struct(*_RECENCY_ORDER, "videos")).alias("chart"))
        .select("country_code", "chart.*")
    )
    entries = chart_entries(latest_charts).select(
        "country_code", "position", "extract_date", "video.*"
    )
    return upsert_stream(entries, ["country_code"], target, run)


def stream_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots into a new fact table and return its keys, channel names and engagement counts.

    One row per video per snapshot, with the same column types as the batch load.
    """
    snapshots = stream_table(spark, data_dir, "chart_snapshots")
    run_dir = new_scratch_path(spark, "stream")
    fact_table = DatedTable(spark, f"{run_dir}/facts")
    start_fact_stream(snapshots, fact_table, StreamRun(run_dir)).awaitTermination()
    return fact_table.read().select(
        *APPEARANCE_KEY, "channel_name", "views", "likes", "comment"
    )


def stream_current_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table with each country's latest chart.

    One row per country and position. The latest chart is selected by ``extract_date``, with ties
    broken by the latest ``written_at`` and then the greatest ``object_key``.
    """
    snapshots = stream_table(spark, data_dir, "chart_snapshots")
    run_dir = new_scratch_path(spark, "stream")
    target = BucketedTable(spark, f"{run_dir}/charts")
    track_current_charts(snapshots, target, StreamRun(run_dir)).awaitTermination()
    return target.read()
