"""Approximate distinct counts using HyperLogLog, which shuffles kilobytes per group instead of raw IDs."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from trendlens.functions.dates import week_start
from trendlens.schemas import CHART_KEY, DATE, TEXT, record
from trendlens.sources.dataset import read_facts
from trendlens.sources.tables import DatedTable, repartition_by_date, distinct_dates
from trendlens.workspace import new_scratch_path

# 2**14 registers give a standard error of 0.8% in at most 16 KB; small sets take far less.
_LOG_REGISTERS = 14

DAILY_SKETCH = record(extract_date=DATE, country_code=TEXT, videos=BinaryType())


def id_sketch(id_col: str) -> Column:
    """Aggregate non-null IDs into an HLL sketch. The prefix prevents empty strings from being skipped."""
    return F.hll_sketch_agg(F.concat(F.lit("#"), id_col), _LOG_REGISTERS)


def weekly_reach(facts: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct videos and channels per category and week."""
    return facts.groupBy("category_id", week_start("extract_date").alias("week")).agg(
        F.count("*").alias("fact_rows"),
        F.hll_sketch_estimate(id_sketch("video_id")).alias("videos"),
        F.hll_sketch_estimate(id_sketch("channel_id")).alias("channels"),
    )


def store_daily_sketches(
    facts: DataFrame, sketch_table: DatedTable, dates: Collection[date]
) -> None:
    """Write one video ID sketch per chart, overwriting the partitions for ``dates``."""
    daily_sketches = facts.groupBy(*CHART_KEY).agg(
        id_sketch("video_id").alias("videos")
    )
    sketch_table.replace_dates(repartition_by_date(daily_sketches), dates)


def rolling_video_counts(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 7-day and 28-day distinct videos per country by merging daily sketches."""
    country_window = Window.partitionBy("country_code").orderBy(
        F.unix_date("extract_date")
    )
    window_7d = country_window.rangeBetween(-6, 0)
    window_28d = country_window.rangeBetween(-27, 0)
    merged_sketch = F.hll_union_agg("videos")
    return sketches.select(
        "country_code",
        "extract_date",
        F.count("*").over(window_28d).cast("int").alias("chart_days_28d"),
        F.hll_sketch_estimate(merged_sketch.over(window_7d)).alias("videos_7d"),
        F.hll_sketch_estimate(merged_sketch.over(window_28d)).alias("videos_28d"),
    )


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct counts of trending videos and channels per category and week.

    One row per category (including null) and week. The estimates have a standard error below 1%.
    """
    return weekly_reach(read_facts(spark, data_dir))


def approx_rolling_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per chart and estimate rolling distinct video counts from the stored sketches.

    One row per chart, covering the 7 and 28 calendar days ending on its date. ``chart_days_28d`` is
    exact.
    """
    facts = read_facts(spark, data_dir)
    sketch_table = DatedTable(spark, new_scratch_path(spark, "sketches"), DAILY_SKETCH)
    store_daily_sketches(facts, sketch_table, distinct_dates(facts))
    return rolling_video_counts(sketch_table.read())
