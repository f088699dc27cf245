"""Reports on channel reach, chart share and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import week_start
from trendlens.functions.measures import deterministic_max_by, max_counters, total
from trendlens.operators.facts import filter_not_null, last_date
from trendlens.operators.ranking import top_k
from trendlens.sources.dataset import read_facts


def reach(facts: DataFrame) -> DataFrame:
    """Return each channel id's latest name, reach metrics and summed peak counters, counting each video once.

    Uses grouping sets to aggregate by video, country and month in a single pass.
    """
    dimensions = ["video_id", "country_code", "month"]
    is_video = F.col("video_id").isNotNull()
    is_month = F.col("month").isNotNull()
    channel_stats = (
        _monthly_appearances(facts)
        .groupingSets(
            [["channel_id", name] for name in dimensions], "channel_id", *dimensions
        )
        .agg(
            F.sum("appearances").alias("appearances"),
            F.bit_or("days").alias("days"),
            *max_counters()
        )
        .groupBy("channel_id")
        .agg(
            F.count("video_id").alias("videos"),
            F.count("country_code").alias("countries"),
            total(F.when(is_month, F.bit_count("days"))).alias("chart_days"),
            total(F.when(is_video, F.col("appearances"))).alias("appearances"),
            total(F.when(is_video, F.col("views"))).alias("unique_views"),
            total(F.when(is_video, F.col("likes"))).alias("unique_likes"),
        )
    )
    latest_names = (
        filter_not_null(facts, "channel_id", "video_id", "channel_name")
        .groupBy("channel_id", "channel_name")
        .agg(F.max("extract_date").alias("last_used"))
        .groupBy("channel_id")
        .agg(deterministic_max_by("channel_name", F.unix_date("last_used")))
    )
    return latest_names.join(channel_stats, "channel_id", "right")


def monthly_leaders(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` channels by chart appearances in each country and month, with their share."""
    month_key = ["country_code", "month"]
    channel_counts = (
        _monthly_appearances(facts)
        .groupBy(*month_key, "channel_id")
        .agg(F.sum("appearances").alias("appearances"), F.count("*").alias("videos"))
    )
    monthly_totals = channel_counts.groupBy(*month_key).agg(
        F.sum("appearances").alias("all_appearances")
    )
    top_channels = top_k(
        channel_counts,
        month_key,
        [F.desc("appearances"), F.desc("videos"), "channel_id"],
        k,
    )
    share = F.col("appearances") / F.col("all_appearances")
    return top_channels.join(monthly_totals, month_key).select(
        *month_key, "place", "channel_id", "appearances", "videos", share.alias("share")
    )


def concentration(facts: DataFrame) -> DataFrame:
    """Compute each country's top share, Herfindahl and Gini indices, and channels needed for a 50% share.

    Channels are first aggregated into a histogram by appearance count. T appearances yield fewer than
    sqrt(2T) distinct counts, so the window partition is small even for the largest country.
    """
    appearances = F.col("appearances")
    channels = F.col("channels")
    bin_total = appearances * channels
    country_window = Window.partitionBy("country_code")
    cumulative_window = country_window.orderBy(appearances.desc())
    histogram = (
        _monthly_appearances(facts)
        .groupBy("country_code", "channel_id")
        .agg(F.sum(appearances).alias("appearances"))
        .groupBy("country_code", "appearances")
        .agg(F.count("*").alias("channels"))
        .withColumns(
            {
                "n": F.sum(channels).over(country_window),
                "all_places": F.sum(bin_total).over(country_window),
                "channels_above": F.sum(channels).over(cumulative_window) - channels,
                "places_above": F.sum(bin_total).over(cumulative_window) - bin_total,
            }
        )
    )
    share = appearances / F.col("all_places")
    channels_below = F.col("n") - F.col("channels_above") - channels
    remaining_to_half = F.col("all_places") / 2 - F.col("places_above")
    channels_needed = F.least(
        channels, F.greatest(F.ceil(remaining_to_half / appearances), F.lit(0))
    )
    pairwise_diff_sum = F.sum(
        bin_total.cast("double") * (channels_below - F.col("channels_above"))
    )
    return histogram.groupBy("country_code").agg(
        F.sum(channels).alias("channels"),
        F.sum(bin_total).alias("appearances"),
        F.max(share).alias("top_share"),
        F.sum(channels * share * share).alias("herfindahl"),
        (pairwise_diff_sum / F.sum(channels) / F.sum(bin_total)).alias("gini"),
        F.sum(channels_needed).alias("channels_for_half"),
    )


def _monthly_appearances(facts: DataFrame) -> DataFrame:
    """Aggregate peak counters and distinct ``appearances`` by channel, video, country and month.

    ``days`` is a bitmask of the days of the month, which allows partial aggregation before the shuffle.
    """
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("extract_date")
    )
    month = F.trunc("extract_date", "month").alias("month")
    return (
        filter_not_null(facts, "channel_id", "video_id")
        .groupBy("country_code", month, "channel_id", "video_id")
        .agg(F.bit_or(day_bit).alias("days"), *max_counters())
        .withColumn("appearances", F.bit_count("days"))
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Group channels into cohorts by first chart week and count how many are active in each week since."""
    valid_facts = filter_not_null(facts, "channel_id")
    active_counts = (
        valid_facts.select("channel_id", week_start("extract_date").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("channel_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("age"),
        )
        .count()
    )
    counts_by_age = F.col("by_age")
    last_age = (F.datediff(last_date(valid_facts), "cohort_week") / 7).cast("int")
    return (
        active_counts.groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("age", "count"))).alias("by_age")
        )
        .withColumn("last_age", last_age)
        .withColumn("weeks_later", F.explode(F.sequence(F.lit(0), "last_age")))
        .select(
            "cohort_week",
            "weeks_later",
            counts_by_age[0].alias("cohort_size"),
            F.coalesce(F.try_element_at(counts_by_age, "weeks_later"), F.lit(0)).alias(
                "active_channels"
            ),
        )
        .withColumn("retention", F.col("active_channels") / F.col("cohort_size"))
    )


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel metrics that count each video once instead of once per day and country.

    Returns one row per channel id, so channels sharing a name aren't merged and renamed channels aren't
    split. ``unique_views`` and ``unique_likes`` sum each video's peak value.
    """
    return reach(read_facts(spark, data_dir))


def top_channels_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels by chart appearances in each country and month.

    An appearance is a distinct (date, video) pair. Ties are broken by most videos, then smallest id.
    ``share`` is relative to the appearances of all channels, including those outside the top ten.
    """
    return monthly_leaders(read_facts(spark, data_dir))


def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each country's chart is among a few channels.

    Returns one row per country. A channel's appearances are its distinct (date, video) pairs in that country.
    """
    return concentration(read_facts(spark, data_dir))


def channel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly chart retention for cohorts of channels that first charted in the same week.

    Returns one row per cohort and elapsed week up to the latest week, including weeks with no active
    channels. Weeks begin on Monday.
    """
    return cohort_retention(read_facts(spark, data_dir))
