"""Reports on chart composition: category shares, rolling views and region restriction conflicts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import week_start
from trendlens.functions.measures import total
from trendlens.operators.facts import filter_not_null
from trendlens.operators.joins import look_up
from trendlens.schemas import APPEARANCE_KEY, CHART_KEY
from trendlens.sources.dataset import read_facts


def weekly_category_shares(facts: DataFrame) -> DataFrame:
    """Compute each category's share of a country's weekly appearances, along with the previous week's share.

    ``previous_share`` is 0 if only the category was absent that week, and null if the country had no data.
    """
    category_counts = (
        filter_not_null(facts, "video_id")
        .groupBy(*APPEARANCE_KEY)
        .agg(F.min("category_id").alias("category_id"))
        .groupBy(
            "country_code", week_start("extract_date").alias("week"), "category_id"
        )
        .agg(F.count("*").alias("appearances"))
    )
    country_window = Window.partitionBy("country_code").orderBy("week")
    category_window = Window.partitionBy("country_code", "category_id").orderBy("week")
    previous_week = F.date_sub("week", 7)
    weekly_totals = (
        category_counts.groupBy("country_code", "week")
        .agg(F.sum("appearances").alias("all_appearances"))
        .withColumn(
            "has_week_before", F.lag("week").over(country_window) == previous_week
        )
    )
    previous_share = F.when(
        F.lag("week").over(category_window) == previous_week,
        F.lag("share").over(category_window),
    ).when(F.col("has_week_before"), 0.0)
    return (
        look_up(category_counts, weekly_totals, ["country_code", "week"])
        .withColumn("share", F.col("appearances") / F.col("all_appearances"))
        .select(
            *category_counts.columns, "share", previous_share.alias("previous_share")
        )
    )


def rolling_views(facts: DataFrame) -> DataFrame:
    """Compute chart views per country and calendar day, with a 7-day rolling mean and a week-over-week ratio."""
    country_window = Window.partitionBy("country_code")
    next_chart_date = F.lead("extract_date").over(
        country_window.orderBy("extract_date")
    )
    day_window = country_window.orderBy("day")
    rolling_window = day_window.rowsBetween(-6, 0)
    return (
        filter_not_null(facts, "video_id")
        .groupBy(*APPEARANCE_KEY)
        .agg(F.max("views").alias("views"))
        .groupBy(*CHART_KEY)
        .agg(total("views").alias("views"))
        .withColumn("until", F.coalesce(F.date_sub(next_chart_date, 1), "extract_date"))
        .withColumn(
            "later",
            F.explode(F.sequence(F.lit(0), F.datediff("until", "extract_date"))),
        )
        .select(
            "country_code",
            F.date_add("extract_date", "later").alias("day"),
            F.when(F.col("later") == 0, F.col("views")).alias("chart_views"),
        )
        .withColumns(
            {
                "days_in_window": F.count("chart_views")
                .over(rolling_window)
                .cast("int"),
                "average_7d": F.avg("chart_views").over(rolling_window),
                "week_ratio": F.try_divide(
                    "chart_views", F.lag("chart_views", 7).over(day_window)
                ),
            }
        )
    )


def restriction_conflicts(facts: DataFrame) -> DataFrame:
    """Find videos that chart in a country listed in ``blocked_regions`` or missing from ``allowed_regions``."""

    def contains_country(regions_column: str) -> Column:
        return F.array_contains(regions_column, F.col("country_code")).eqNullSafe(True)

    reason = F.when(contains_country("blocked_regions"), "blocked").when(
        F.col("allowed_regions").isNotNull() & ~contains_country("allowed_regions"),
        "not_allowed",
    )
    return (
        filter_not_null(facts.withColumn("reason", reason), "video_id", "reason")
        .groupBy("video_id", "country_code", "reason")
        .agg(
            F.count_distinct("extract_date").alias("days"),
            F.min("extract_date").alias("first_date"),
            F.max("extract_date").alias("last_date"),
        )
    )


def category_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's weekly share of a country's chart.

    Returns one row per country, week and observed category, including the null category. An appearance
    with several categories is assigned to the smallest category id.
    """
    return weekly_category_shares(read_facts(spark, data_dir))


def country_rolling_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily time series of chart views per country.

    Returns one row per country and day from its first chart to its last. ``chart_views`` sums each video's
    maximum views that day, and is null on days without a chart.
    """
    return rolling_views(read_facts(spark, data_dir))


def region_restriction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that chart in countries where their region restrictions make them unavailable.

    Returns one row per video, country and ``reason``, where ``'blocked'`` takes precedence over
    ``'not_allowed'``. An empty allowlist excludes every country; a null one means no restriction.
    """
    return restriction_conflicts(read_facts(spark, data_dir))
