"""Build the dashboard's OLAP cube over country, category and week, including subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import week_start
from trendlens.functions.measures import (
    ENGAGEMENT_SUMS,
    engagement_sums,
    measures_from_sums,
)
from trendlens.sources.dataset import read_facts
from trendlens.sources.tables import VersionedTable
from trendlens.workspace import new_scratch_path

DIMENSIONS = ["country_code", "category_id", "week"]


def build_cube(facts: DataFrame) -> DataFrame:
    """Aggregate row counts, distinct videos, views and likes for all eight grouping sets.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions (4 for country, 2 for category,
    1 for week) that distinguishes a subtotal from a null category. Facts are pre-aggregated to one row
    per video and cube cell, so the cube expands far fewer rows.
    """
    video_totals = (
        facts.withColumn("week", week_start("extract_date"))
        .groupBy(*DIMENSIONS, "video_id")
        .agg(F.count("*").alias("fact_rows"), *engagement_sums())
    )
    return (
        video_totals.cube(*DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count_distinct("video_id").alias("videos"),
            *(F.sum(name).alias(name) for name in ("fact_rows", *ENGAGEMENT_SUMS)),
        )
        .select("level", *DIMENSIONS, "fact_rows", "videos", *measures_from_sums())
    )


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's cube and return it.

    The cube has one row per non-empty group. Weeks begin on Monday. Duplicate facts count towards every
    measure except ``videos``, so row counts and totals reconcile at every ``level``.
    """
    target = VersionedTable(spark, new_scratch_path(spark, "cube"))
    target.replace(build_cube(read_facts(spark, data_dir)))
    return target.read()
