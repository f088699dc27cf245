"""Top videos per chart and day-over-day chart changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.measures import total
from trendlens.operators.facts import appearances, filter_not_null
from trendlens.operators.ranking import top_k
from trendlens.operators.snapshots import with_valid_dates
from trendlens.schemas import APPEARANCE_KEY, CHART_KEY, STAY_KEY
from trendlens.sources.dataset import read_facts, read_snapshots


def most_viewed(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` videos by views for each chart, breaking ties by video ID."""
    videos = (
        filter_not_null(facts, "video_id", "views")
        .groupBy(*APPEARANCE_KEY)
        .agg(F.min("title").alias("title"), F.max("views").alias("views"))
    )
    top_videos = top_k(videos, CHART_KEY, [F.desc("views"), "video_id"], k)
    return top_videos.select(*CHART_KEY, "place", "video_id", "title", "views")


def position_moves(snapshots: DataFrame) -> DataFrame:
    """Compute each video's day-over-day position change where both days have a non-empty chart.

    Each chart is exploded into two rows, keyed by its own date and the next. A single aggregation then
    pairs a video's current and previous positions and also detects entries and exits.
    """
    charts = (
        with_valid_dates(snapshots)
        .select(*CHART_KEY, F.col("videos.video_id").alias("ids"))
        .where(F.array_size("ids") > 0)
        .withColumn("age", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("extract_date", F.date_add("extract_date", "age"))
    )
    comparable_charts = (
        charts.groupBy(*CHART_KEY)
        .agg((F.min("age") < F.max("age")).alias("has_both_days"))
        .where("has_both_days")
    )
    position = F.col("position")
    previous_position = F.col("previous_position")
    move_type = (
        F.when(previous_position.isNull(), "new")
        .when(position.isNull(), "dropped")
        .when(position < previous_position, "up")
        .when(position > previous_position, "down")
        .otherwise("same")
    )
    return (
        charts.join(comparable_charts, CHART_KEY, "left_semi")
        .select(*CHART_KEY, "age", F.posexplode("ids").alias("index", "video_id"))
        .where(F.col("video_id").isNotNull())
        .groupBy(*APPEARANCE_KEY)
        .agg(
            F.min(F.when(F.col("age") == 0, F.col("index") + 1)).alias("position"),
            F.min(F.when(F.col("age") == 1, F.col("index") + 1)).alias(
                "previous_position"
            ),
        )
        .withColumns({"places_gained": previous_position - position, "move": move_type})
    )


def turnover(facts: DataFrame) -> DataFrame:
    """Count each chart's retained, new, returning and dropped videos since the country's previous chart."""
    country_window = Window.partitionBy("country_code").orderBy(
        F.unix_date("extract_date")
    )
    preceding_window = country_window.rangeBetween(Window.unboundedPreceding, -1)
    last_seen = F.col("last_seen")
    previous_date = F.col("previous_date")
    count = F.col("count")
    return (
        appearances(facts)
        .withColumn(
            "last_seen",
            F.lag("extract_date").over(country_window.partitionBy(*STAY_KEY)),
        )
        .groupBy(*CHART_KEY, last_seen)
        .count()
        .withColumn("previous_date", F.max("extract_date").over(preceding_window))
        .groupBy("country_code", "extract_date", previous_date)
        .agg(
            F.sum(count).alias("videos"),
            total(F.when(last_seen == previous_date, count)).alias("stayed"),
            total(F.when(last_seen.isNull(), count)).alias("debuts"),
            total(F.when(last_seen < previous_date, count)).alias("comebacks"),
        )
        .withColumn(
            "exits", F.lag("videos", default=0).over(country_window) - F.col("stayed")
        )
    )


def top_videos_per_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most viewed videos per country and date.

    Videos are deduplicated within each chart, taking the maximum views and the minimum title.
    """
    return most_viewed(read_facts(spark, data_dir))


def chart_position_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily position changes, entries and exits from snapshots, the only source of chart order.

    One row per date, country and video on that day's or the previous day's chart. Duplicate videos
    use their first position.
    """
    return position_moves(read_snapshots(spark, data_dir))


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chart turnover for each country.

    One row per chart, compared with the country's previous chart regardless of date gaps. ``stayed``,
    ``debuts`` and ``comebacks`` sum to ``videos``.
    """
    return turnover(read_facts(spark, data_dir))
