"""Approximate quantiles, heavy hitters and stratified sampling for profiling skewed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.text import tag_set
from trendlens.operators.facts import filter_not_null
from trendlens.operators.ranking import rank_in_groups
from trendlens.sources.dataset import read_facts

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 4000
# A frequent-items sketch of this size has a count error below 0.04% of all occurrences.
_TRACKED_TAGS = 10_000


def counter_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles, per category and counter."""
    unpivoted = facts.unpivot(
        "category_id", ["views", "likes", "comment"], "measure", "value"
    )
    estimates = F.percentile_approx("value", list(QUANTILES.values()), _RANK_ACCURACY)
    return (
        filter_not_null(unpivoted, "value")
        .groupBy("category_id", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_tags(facts: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return tags whose estimated count is at least ``min_share`` of all tag occurrences (``total``).

    Each task keeps a fixed-size sketch, so the long tail of tags is never shuffled.
    """
    max_tags = min(int(1 / min_share) + 1, _TRACKED_TAGS)
    top_tags = F.call_function(
        "approx_top_k", F.col("tag"), F.lit(max_tags), F.lit(_TRACKED_TAGS)
    )
    return (
        facts.select(F.explode(tag_set("tags")).alias("tag"))
        .agg(top_tags.alias("leaders"), F.count("*").alias("total"))
        .select(F.inline("leaders").alias("tag", "estimate"), "total")
        .where(F.col("estimate") >= F.col("total") * min_share)
    )


def stratified_sample(
    facts: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Sample one in ``sampling_interval`` videos per category, rounded up, with inverse-probability weights.

    Videos are ordered by a seeded hash of their id, so for a given seed the sample depends only on the set of videos.
    """
    videos = (
        filter_not_null(facts, "video_id")
        .groupBy("video_id")
        .agg(
            F.min("category_id").alias("category_id"),
            F.max("views").alias("peak_views"),
        )
    )
    hash_order = [F.xxhash64(F.lit(seed), "video_id"), "video_id"]
    sample_size = F.ceil(F.col("group_size") / sampling_interval)
    return (
        rank_in_groups(videos, ["category_id"], hash_order)
        .where(F.col("rank") <= sample_size)
        .select(
            "video_id",
            "category_id",
            (F.col("group_size") / sample_size).alias("weight"),
            "peak_views",
        )
    )


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of views, likes and comments, since means hide the skew.

    Returns one row per category and counter with non-null values. Each quantile is an observed value with
    a rank error well under 0.1%.
    """
    return counter_quantiles(read_facts(spark, data_dir))


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tags: all with at least 0.5% of occurrences, and none below 0.4%.

    A tag is counted once per fact row that contains it. The error in ``estimate`` is less than 0.1% of the
    exact ``total``.
    """
    return heavy_tags(read_facts(spark, data_dir))


def sample_videos_by_category(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted 10% sample of each category's videos as a small dashboard extract.

    Videos in a category are equally likely to be selected, regardless of how often they charted. A category's
    weights sum to its video count.
    """
    return stratified_sample(read_facts(spark, data_dir), seed=seed)
