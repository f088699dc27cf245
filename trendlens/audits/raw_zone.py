"""Data quality checks for snapshots: late arrivals, reconciliation with the fact table and duration values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import utc_date
from trendlens.functions.durations import duration_label, duration_seconds
from trendlens.functions.measures import total
from trendlens.functions.responses import video_count
from trendlens.operators.snapshots import with_valid_dates
from trendlens.schemas import APPEARANCE_KEY, CHART_KEY
from trendlens.sources.dataset import read_facts, read_snapshots


def lateness(snapshots: DataFrame) -> DataFrame:
    """Count empty snapshots and late snapshots (written on a later UTC day) per date."""
    videos = F.col("videos")
    days_late = F.greatest(F.datediff(utc_date("written_at"), "extract_date"), F.lit(0))
    return (
        with_valid_dates(snapshots)
        .withColumn("videos", video_count(videos))
        .groupBy("extract_date")
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(videos == 0).alias("empty_snapshots"),
            F.count_if(days_late > 0).alias("late_snapshots"),
            total(F.when(days_late > 0, videos)).alias("late_videos"),
            F.max(days_late).alias("most_days_late"),
        )
    )


def reconcile(snapshots: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each chart's snapshot with its facts by row count and video IDs.

    Both sides are unioned and aggregated rather than joined, so duplicate keys cannot cause fan-out.
    """
    snapshot_entries = (
        with_valid_dates(snapshots)
        .select(
            *CHART_KEY, F.posexplode_outer("videos.video_id").alias("index", "video_id")
        )
        .select(
            *APPEARANCE_KEY, F.isnotnull("index").cast("int").alias("snapshot_rows")
        )
    )
    fact_entries = facts.select(*APPEARANCE_KEY, F.lit(1).alias("fact_rows"))
    snapshot_rows = F.col("snapshot_rows")
    fact_rows = F.col("fact_rows")
    has_id = F.col("video_id").isNotNull()
    status = (
        F.when(snapshot_rows.isNull(), "no_snapshot")
        .when((snapshot_rows == 0) & (fact_rows == 0), "empty")
        .when(fact_rows == 0, "not_loaded")
        .when(F.col("only_in_snapshot") + F.col("only_in_facts") > 0, "videos_differ")
        .when(snapshot_rows != fact_rows, "counts_differ")
        .otherwise("match")
    )
    return (
        snapshot_entries.unionByName(fact_entries, allowMissingColumns=True)
        .groupBy(*APPEARANCE_KEY)
        .agg(
            F.sum(snapshot_rows).alias("snapshot_rows"),
            F.sum(fact_rows).alias("fact_rows"),
        )
        .groupBy(*CHART_KEY)
        .agg(
            F.sum(snapshot_rows).alias("snapshot_rows"),
            total(fact_rows).alias("fact_rows"),
            F.count_if(has_id & fact_rows.isNull()).alias("only_in_snapshot"),
            F.count_if(has_id & snapshot_rows.isNull()).alias("only_in_facts"),
        )
        .withColumn("status", status)
    )


def duration_table(snapshots: DataFrame) -> DataFrame:
    """Return each distinct duration with its stored label, actual length in seconds and occurrence count."""
    duration = F.col("duration")
    return (
        snapshots.select(F.explode("videos.duration").alias("duration"))
        .groupBy(duration)
        .agg(
            duration_label(duration).alias("label"),
            duration_seconds(duration).alias("seconds"),
            F.count("*").alias("occurrences"),
        )
    )


def late_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of snapshots that are empty or arrived too late for that day's load.

    Returns one row per valid snapshot date. A snapshot is late if it was written on a later UTC day
    than its ``extract_date``.
    """
    return lateness(read_snapshots(spark, data_dir))


def reconcile_raw_and_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw zone with the fact table, flagging missing, duplicated or mismatched charts.

    Returns one row per chart in either source. ``status`` is the first that applies of ``'no_snapshot'``,
    ``'empty'``, ``'not_loaded'``, ``'videos_differ'``, ``'counts_differ'`` and ``'match'``.
    """
    return reconcile(read_snapshots(spark, data_dir), read_facts(spark, data_dir))


def duration_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored label and actual length of each duration in the raw zone.

    Returns one row per distinct duration string, including null. ``seconds`` is null unless the string
    is a valid duration in days, hours, minutes and seconds.
    """
    return duration_table(read_snapshots(spark, data_dir))
