"""Pairwise country reports: chart similarity and lead/lag on shared videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.facts import first_chart_dates, filter_not_null
from trendlens.operators.overlaps import frequent_pairs, nearest_members, with_sizes
from trendlens.sources.dataset import read_facts


def closest_countries(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return each country's ``k`` nearest neighbours by Jaccard similarity of all charted videos."""
    country_videos = (
        filter_not_null(facts, "video_id").select("video_id", "country_code").distinct()
    )
    return nearest_members(
        with_sizes(country_videos.toDF("group", "member")), k
    ).select(
        F.col("member").alias("country_code"),
        "place",
        F.col("other").alias("other_country"),
        F.col("shared").alias("shared_videos"),
        "similarity",
    )


def lead_and_lag(facts: DataFrame, min_shared: int = 5) -> DataFrame:
    """Compute lead counts and ``country_a``'s mean lead for pairs sharing at least ``min_shared`` videos."""
    arrivals = first_chart_dates(facts).select(
        "video_id", "country_code", F.unix_date("arrival")
    )
    return frequent_pairs(arrivals.toDF("group", "member", "value"), min_shared).select(
        F.col("a").alias("country_a"),
        F.col("b").alias("country_b"),
        F.col("shared").alias("shared_videos"),
        F.col("a_lower").alias("a_first"),
        F.col("b_lower").alias("b_first"),
        (F.col("shared") - F.col("a_lower") - F.col("b_lower")).alias("same_day"),
        (F.col("value_gap") / F.col("shared")).alias("mean_lag_days"),
    )


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most similar countries for each country, by overlap of charted videos.

    ``similarity`` is the exact Jaccard index (intersection over union). Ties are broken by ascending
    country code.
    """
    return closest_countries(read_facts(spark, data_dir))


def country_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which country in each pair charts shared videos first, and by how many days.

    One row per pair that shares at least five videos with a known start date. ``mean_lag_days`` is
    positive when ``country_a`` leads.
    """
    return lead_and_lag(read_facts(spark, data_dir))
