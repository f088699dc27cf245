"""Video engagement by like rate, publish hour and duration. Each video is counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import utc_date, utc_hour
from trendlens.functions.durations import duration_seconds
from trendlens.functions.parsing import counter
from trendlens.functions.responses import select_video_fields
from trendlens.operators.facts import filter_not_null
from trendlens.operators.joins import look_up
from trendlens.operators.ranking import exact_percentiles, first_per_key
from trendlens.operators.snapshots import chart_entries
from trendlens.sources.dataset import read_facts, read_snapshots
from trendlens.workspace import materialize

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
_SCORE_SCALE = 0.6745
OUTLIER_SCORE = 3.5

# Inclusive upper bounds of the duration bands, in seconds. The last band is unbounded.
SHORT_SECONDS = 60
MEDIUM_SECONDS = 1200


def like_rate_outliers(facts: DataFrame) -> DataFrame:
    """Return videos whose log like rate is an outlier in their category, using the modified z-score."""

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = exact_percentiles(df, ["category_id"], value_col, {output_col: 0.5})
        return look_up(df, medians, ["category_id"])

    videos = materialize(
        filter_not_null(facts, "video_id")
        .groupBy("video_id")
        .agg(
            F.min("category_id").alias("category_id"),
            F.max("views").alias("views"),
            F.max("likes").alias("likes"),
        )
        .where((F.col("views") > 0) & (F.col("likes") > 0))
        .withColumn("like_rate", F.col("likes") / F.col("views"))
    )
    deviation = F.col("log_rate") - F.col("centre")
    log_rates = with_median(
        videos.withColumn("log_rate", F.ln("like_rate")), "log_rate", "centre"
    )
    log_rates = materialize(log_rates.withColumn("distance", F.abs(deviation)))
    z_score = F.try_divide(_SCORE_SCALE * deviation, F.col("spread"))
    return (
        with_median(log_rates, "distance", "spread")
        .select(*videos.columns, z_score.alias("score"))
        .where(F.abs("score") > OUTLIER_SCORE)
    )


def publish_hour_stats(facts: DataFrame) -> DataFrame:
    """Compute video count, median views and mean chart days for all 168 UTC publish hours of the week."""
    published = F.col("published")
    videos = materialize(
        filter_not_null(facts, "video_id")
        .groupBy("video_id")
        .agg(
            F.min("publish_time").alias("published"),
            F.max("views").alias("views"),
            F.count_distinct("extract_date").alias("chart_days"),
        )
        .where(published.isNotNull())
        .select(
            (F.weekday(utc_date(published)) * 24 + utc_hour(published)).alias("slot"),
            "views",
            "chart_days",
        )
    )
    hourly_stats = videos.groupBy("slot").agg(
        F.count("*").alias("videos"), F.avg("chart_days").alias("mean_chart_days")
    )
    return (
        facts.sparkSession.range(7 * 24, numPartitions=1)
        .select(F.col("id").cast("int").alias("slot"))
        .join(hourly_stats, "slot", "left")
        .join(
            exact_percentiles(videos, ["slot"], "views", {"median_views": 0.5}),
            "slot",
            "left",
        )
        .select(
            (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
            (F.col("slot") % 24).alias("hour"),
            F.coalesce("videos", F.lit(0)).alias("videos"),
            "median_views",
            "mean_chart_days",
        )
    )


def engagement_by_length(snapshots: DataFrame) -> DataFrame:
    """Compute mean views and like rate per category and duration band from each video's latest raw record."""
    pruned_videos = select_video_fields(
        F.col("videos"), "video_id", "category_id", "duration", "view", "like"
    )
    entries = chart_entries(
        snapshots.select("object_key", pruned_videos.alias("videos"))
    )
    latest_entries = first_per_key(
        filter_not_null(
            entries.select("object_key", "position", "video.*"), "video_id"
        ),
        ["video_id"],
        [F.desc("object_key"), "position"],
    )
    seconds = F.col("seconds")
    views = F.col("views")
    likes = F.col("likes")
    duration_band = (
        F.when(seconds.isNull(), "unknown")
        .when(seconds == 0, "zero")
        .when(seconds <= SHORT_SECONDS, "short")
        .when(seconds <= MEDIUM_SECONDS, "medium")
        .otherwise("long")
    )
    has_like_rate = likes.isNotNull() & (views > 0)
    return (
        latest_entries.select(
            "category_id",
            duration_seconds(F.col("duration")).alias("seconds"),
            counter(F.col("view")).cast("double").alias("views"),
            counter(F.col("like")).cast("double").alias("likes"),
        )
        .groupBy("category_id", duration_band.alias("band"))
        .agg(
            F.count("*").alias("videos"),
            F.avg(views).alias("mean_views"),
            (
                F.sum(F.when(has_like_rate, likes))
                / F.sum(F.when(has_like_rate, views))
            ).alias("like_rate"),
        )
    )


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report videos with an unusually high or low like rate for their category.

    One row per video with an absolute ``score`` above 3.5, based on peak views and likes. Exact
    medians prevent outliers from masking each other.
    """
    return like_rate_outliers(read_facts(spark, data_dir))


def publish_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trending video counts and performance by publish weekday and hour.

    Always returns 168 rows, with Monday as weekday 1. Each video counts once, at its earliest publish time.
    """
    return publish_hour_stats(read_facts(spark, data_dir))


def duration_band_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement by duration, reading the raw zone because the stored duration label is lossy.

    One row per category and band: ``'zero'``, ``'short'`` (up to 1 minute), ``'medium'`` (up to 20
    minutes), ``'long'`` or ``'unknown'``.
    """
    return engagement_by_length(read_snapshots(spark, data_dir))
