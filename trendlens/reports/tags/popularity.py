"""Tag and title word popularity. Tags are trimmed and lower-cased; empty tags are dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import week_start
from trendlens.functions.measures import total
from trendlens.functions.text import tag_set, words
from trendlens.operators.facts import first_date, filter_not_null, explode_distinct_tags
from trendlens.operators.joins import look_up
from trendlens.operators.ranking import top_k
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize


def tag_reach(facts: DataFrame) -> DataFrame:
    """Compute each tag's distinct video, channel and country counts, date range and total peak views."""
    valid_facts = filter_not_null(facts, "video_id")
    dimensions = ["video_id", "channel_id", "country_code"]
    date_range_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    video_tags = (
        filter_not_null(valid_facts, "tags")
        .groupBy(*dimensions, "tags")
        .agg(
            F.min("extract_date").alias("first_date"),
            F.max("extract_date").alias("last_date"),
        )
    )
    peak_views = valid_facts.groupBy("video_id").agg(F.max("views").alias("peak_views"))
    return (
        look_up(video_tags, peak_views, ["video_id"])
        .withColumn("tag", F.explode(tag_set("tags")))
        .groupingSets([["tag", name] for name in dimensions], "tag", *dimensions)
        .agg(*date_range_aggs, F.max("peak_views").alias("peak_views"))
        .groupBy("tag")
        .agg(
            F.count("video_id").alias("videos"),
            F.count("channel_id").alias("channels"),
            F.count("country_code").alias("countries"),
            *date_range_aggs,
            total(F.when(F.col("video_id").isNotNull(), F.col("peak_views"))).alias(
                "unique_views"
            ),
        )
    )


def weekly_risers(facts: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` tags by week-over-week gain in video count, for each week after the first."""
    tag_window = Window.partitionBy("tag").orderBy("week")
    is_consecutive = F.lag("week").over(tag_window) == F.date_sub("week", 7)
    gains = (
        explode_distinct_tags(
            facts.withColumn("week", week_start("extract_date")), "video_id", "week"
        )
        .groupBy("week", "tag")
        .agg(F.count("*").alias("videos"))
        .withColumn(
            "previous_videos",
            F.when(is_consecutive, F.lag("videos").over(tag_window)).otherwise(0),
        )
        .withColumn("gain", F.col("videos") - F.col("previous_videos"))
        .where((F.col("gain") > 0) & (F.col("week") > first_date(facts)))
    )
    top_tags = top_k(gains, ["week"], [F.desc("gain"), "tag"], k)
    return top_tags.select("week", "place", "tag", "videos", "previous_videos", "gain")


def distinctive_title_words(
    facts: DataFrame, k: int = 20, min_videos: int = 3
) -> DataFrame:
    """Return the ``k`` title words most specific to each category, using each video's latest title."""
    latest_first = F.struct(-F.unix_date("last_used"), "title", "category_id")
    videos = materialize(
        filter_not_null(facts, "video_id", "title", "category_id")
        .groupBy("video_id", "title", "category_id")
        .agg(F.max("extract_date").alias("last_used"))
        .groupBy("video_id")
        .agg(F.min(latest_first).alias("latest"))
        .select("latest.category_id", "latest.title")
    )
    word_counts = (
        videos.select(
            "category_id", F.explode(F.array_distinct(words("title"))).alias("word")
        )
        .groupBy("category_id", "word")
        .agg(F.count("*").alias("videos"))
        .withColumn("all_videos", F.sum("videos").over(Window.partitionBy("word")))
        .where(F.col("videos") >= min_videos)
    )
    # A decimal scale of 25 distinguishes any two unequal ratios of counts below one trillion.
    specificity = F.col("videos").cast("decimal(25,12)") / F.col("all_videos").cast(
        "decimal(13,0)"
    )
    top_words = top_k(
        word_counts, ["category_id"], [specificity.desc(), F.desc("videos"), "word"], k
    )
    category_sizes = videos.groupBy("category_id").agg(
        F.count("*").alias("category_videos")
    )
    category_share = F.col("videos") / F.col("category_videos")
    overall_share = F.col("all_videos") / videos.agg(F.count("*")).scalar()
    return top_words.join(category_sizes, "category_id").select(
        "category_id",
        "place",
        "word",
        "videos",
        "all_videos",
        (category_share / overall_share).alias("lift"),
    )


def tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reach metrics for each tag.

    One row per normalized tag. ``unique_views`` sums the peak views of every video that ever had the
    tag, even if the tag was absent on the peak date.
    """
    return tag_reach(read_facts(spark, data_dir))


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the twenty tags with the largest week-over-week gain in trending videos.

    One row per week and rank, excluding the first week. Only tags with a positive gain are included,
    and ties are broken by ascending tag.
    """
    return weekly_risers(read_facts(spark, data_dir))


def title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most distinctive title words for each category's trending videos.

    Up to twenty words per category, each found in at least three of its videos. ``lift`` is the share
    of the category's videos containing the word divided by the share of all videos containing it.
    """
    return distinctive_title_words(read_facts(spark, data_dir))
