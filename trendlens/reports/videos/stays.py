"""Video lifetimes, streaks, survival curves and time to trend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import hours_until_run
from trendlens.functions.measures import deterministic_max_by, max_counters
from trendlens.operators.facts import appearances, chart_calendar, filter_not_null
from trendlens.operators.joins import look_up
from trendlens.operators.ranking import exact_percentiles
from trendlens.schemas import CHART_KEY, STAY_KEY
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize


def lifetimes(facts: DataFrame) -> DataFrame:
    """Aggregate each video's chart date range, days on chart, country reach and peak views and likes."""
    stays = (
        filter_not_null(facts, "video_id")
        .groupBy(*STAY_KEY)
        .agg(F.collect_set("extract_date").alias("dates"), *max_counters())
    )
    daily_stats = (
        stays.select("*", F.posexplode("dates").alias("index", "day"))
        .groupBy("video_id", "day")
        .agg(
            F.count("*").alias("width"),
            F.count_if(F.col("index") == 0).alias("stays"),
            F.min("country_code").alias("country_code"),
            *max_counters(),
        )
    )
    return daily_stats.groupBy("video_id").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count("*").alias("chart_days"),
        F.sum("stays").alias("countries"),
        F.sum("width").alias("appearances"),
        F.min_by("country_code", "day").alias("first_country"),
        deterministic_max_by("day", "width").alias("widest_date"),
        F.max("width").alias("widest_countries"),
        F.max("views").alias("peak_views"),
        F.max("likes").alias("peak_likes"),
    )


def streaks(facts: DataFrame) -> DataFrame:
    """Find consecutive appearances per video and country. Dates with no chart do not break a streak."""
    stay_window = Window.partitionBy(*STAY_KEY)
    # Gaps and islands: the running count of charts without the video uniquely identifies a streak.
    missed_charts = F.col("chart_no") - F.row_number().over(
        stay_window.orderBy("chart_no")
    )
    return (
        look_up(appearances(facts), chart_calendar(facts), CHART_KEY)
        .withColumn("missed", missed_charts)
        .groupBy(*STAY_KEY, "missed")
        .agg(
            F.min("extract_date").alias("start_date"),
            F.max("extract_date").alias("end_date"),
            F.count("*").alias("chart_days"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .withColumn("streak_no", F.row_number().over(stay_window.orderBy("missed")))
        .select(
            *STAY_KEY, "streak_no", "start_date", "end_date", "chart_days", "ongoing"
        )
    )


def survival_by_category(facts: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days on a country's chart, per category.

    Videos already charting on the country's first date have an unknown start and are excluded.
    Those still charting on its last date are right-censored.
    """
    valid_facts = filter_not_null(facts, "video_id")
    stays = valid_facts.groupBy(*STAY_KEY).agg(
        F.min("extract_date").alias("start"),
        F.max("extract_date").alias("end"),
        F.min("category_id").alias("category_id"),
    )
    country_date_ranges = valid_facts.groupBy("country_code").agg(
        F.min("extract_date").alias("first_chart"),
        F.max("extract_date").alias("last_chart"),
    )
    is_censored = F.col("end") == F.col("last_chart")
    category_window = Window.partitionBy("category_id")
    at_risk = F.sum(F.col("exits") + F.col("censored")).over(
        category_window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - F.col("exits") / F.col("at_risk")).over(
        category_window.orderBy("days")
    )
    return (
        look_up(stays, country_date_ranges, ["country_code"])
        .where(F.col("start") > F.col("first_chart"))
        .groupBy("category_id", (F.datediff("end", "start") + 1).alias("days"))
        .agg(
            F.count_if(~is_censored).alias("exits"),
            F.count_if(is_censored).alias("censored"),
        )
        .select("category_id", "days", at_risk.alias("at_risk"), "exits", "censored")
        .withColumn("survival", survival)
    )


def hours_to_trend_by_country(facts: DataFrame) -> DataFrame:
    """Summarize the hours from publication to a video's first chart appearance, per country."""
    delay_hours = hours_until_run(F.min("publish_time"), F.min("extract_date"))
    stays = (
        filter_not_null(facts, "video_id")
        .groupBy(*STAY_KEY)
        .agg(delay_hours.alias("hours"))
    )
    delays = materialize(
        filter_not_null(stays, "hours").select("country_code", "hours")
    )
    hours = F.col("hours")
    counts = delays.groupBy("country_code").agg(
        F.count("*").alias("videos"),
        F.count_if(hours < 0).alias("before_release"),
        F.count_if((hours >= 0) & (hours < 24)).alias("within_day"),
    )
    percentiles = {"median_hours": 0.5, "p90_hours": 0.9}
    return counts.join(
        exact_percentiles(delays, ["country_code"], "hours", percentiles),
        "country_code",
    )


def video_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a summary of each video's chart history.

    One row per video. Ties are broken by ascending country code for ``first_country`` and by earliest
    date for ``widest_date``.
    """
    return lifetimes(read_facts(spark, data_dir))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of consecutive chart appearances, without treating missed loads as exits.

    One row per country, video and streak. A streak is ``ongoing`` if it includes the country's latest
    chart.
    """
    return streaks(read_facts(spark, data_dir))


def chart_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chart survival curves by category, censoring videos that are still charting.

    One row per category and stay duration in days, including gaps. ``survival`` is the estimated
    fraction of stays that exceed that duration.
    """
    return survival_by_category(read_facts(spark, data_dir))


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long videos take to reach each country's chart.

    One row per country, with exact percentiles of the hours from publication to the first fetch
    containing the video. Negative delays are retained and counted.
    """
    return hours_to_trend_by_country(read_facts(spark, data_dir))
