"""Day-over-day changes in video view counts and metadata.

Facts are pre-aggregated to one row per video and date, so window partition size is bounded by the
number of dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.facts import daily_views, filter_not_null
from trendlens.sources.dataset import read_facts

EDITABLE_FIELDS = ("title", "description", "category_id")


def view_gains(facts: DataFrame) -> DataFrame:
    """Compute the views each video gained since its previous observed date."""
    video_window = Window.partitionBy("video_id").orderBy("extract_date")
    previous_views = F.col("previous_views")
    gain = F.col("gain")
    return (
        daily_views(facts)
        .withColumns(
            {
                "previous_date": F.lag("extract_date").over(video_window),
                "previous_views": F.lag("views").over(video_window),
            }
        )
        .withColumn("gain", F.col("views") - previous_views)
        .withColumns(
            {
                "gain_per_day": gain / F.datediff("extract_date", "previous_date"),
                "growth": F.when(previous_views > 0, gain / previous_views),
            }
        )
        .drop("previous_views")
    )


def detect_metadata_changes(facts: DataFrame) -> DataFrame:
    """Return one row per change to a video's title, description or category, ignoring nulls."""
    preceding_window = (
        Window.partitionBy("video_id")
        .orderBy("extract_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_comparison(field: str) -> Column:
        observed_date = F.when(F.col(field).isNotNull(), F.col("extract_date"))
        return F.struct(
            F.lit(field).alias("field"),
            F.col("extract_date").alias("changed_on"),
            F.max(observed_date).over(preceding_window).alias("previous_date"),
            F.last(field, ignorenulls=True).over(preceding_window).alias("old_value"),
            F.col(field).alias("new_value"),
        )

    return (
        filter_not_null(facts, "video_id")
        .groupBy("video_id", "extract_date")
        .agg(*(F.min(field).alias(field) for field in EDITABLE_FIELDS))
        .withColumn("comparisons", F.array(*map(build_comparison, EDITABLE_FIELDS)))
        .select("video_id", F.inline("comparisons"))
        .where(F.col("old_value") != F.col("new_value"))
    )


def daily_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily view gains derived from cumulative view counts.

    One row per video and date with a view count. ``gain`` is negative when a count was corrected
    downward, and null on a video's first date.
    """
    return view_gains(read_facts(spark, data_dir))


def video_metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metadata changes made while videos were trending.

    One row per video, field and change, with the full old and new values. If countries have conflicting
    values on a date, the minimum is used.
    """
    return detect_metadata_changes(read_facts(spark, data_dir))
