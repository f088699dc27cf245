"""Tag co-occurrence reports. A video's tag set is the union of all its tags over time, with no size limit."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.facts import explode_distinct_tags
from trendlens.operators.graphs import propagate_labels
from trendlens.operators.itemsets import frequent_itemsets
from trendlens.operators.joins import look_up
from trendlens.operators.overlaps import frequent_pairs
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize

MIN_VIDEOS = 3


def pairs_with_lift(facts: DataFrame, min_videos: int = MIN_VIDEOS) -> DataFrame:
    """Compute lift for tag pairs that co-occur on at least ``min_videos`` videos."""
    pairs, num_tagged_videos = _pair_counts(facts, min_videos)
    marginal_product = F.col("videos_a").cast("double") * F.col("videos_b")
    return pairs.withColumn(
        "lift", F.col("videos").cast("double") * num_tagged_videos / marginal_product
    )


def cluster_tags(
    facts: DataFrame, min_lift: int = 3, iterations: int = 10
) -> DataFrame:
    """Detect tag communities by label propagation over pairs with a lift of at least ``min_lift``."""
    pairs, num_tagged_videos = _pair_counts(facts, MIN_VIDEOS)
    n_ab, n_a, n_b = (
        F.col(name).cast("decimal(15,0)") for name in ("videos", "videos_a", "videos_b")
    )
    edges = pairs.where(n_ab * num_tagged_videos >= min_lift * n_a * n_b).select(
        "tag_a", "tag_b", "videos"
    )
    labels = propagate_labels(edges.toDF("a", "b", "weight"), iterations).toDF(
        "tag", "community"
    )
    community_sizes = labels.groupBy("community").agg(
        F.count("*").alias("community_size")
    )
    return look_up(labels, community_sizes, ["community"])


def frequent_sets(
    facts: DataFrame, min_videos: int = MIN_VIDEOS, support_divisor: int = 1000
) -> DataFrame:
    """Mine itemsets of two or more tags with count >= ``min_videos`` and support >= ``1 / support_divisor``."""
    video_tags, num_tagged_videos = _tag_uses(facts)
    min_count = max(min_videos, math.ceil(num_tagged_videos / support_divisor))
    return (
        frequent_itemsets(video_tags.toDF("basket", "item"), min_count)
        .where(F.size("items") > 1)
        .select(
            F.to_json(F.sort_array("items")).alias("tags"),
            F.size("items").alias("size"),
            F.col("count").alias("videos"),
            (F.col("count") / num_tagged_videos).alias("support"),
        )
    )


def _tag_uses(facts: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (video, tag) rows and the number of tagged videos."""
    video_tags = materialize(explode_distinct_tags(facts, "video_id"))
    return video_tags, video_tags.select("video_id").distinct().count()


def _common_tags(video_tags: DataFrame, min_videos: int) -> DataFrame:
    return (
        video_tags.groupBy("tag")
        .agg(F.count("*").alias("videos"))
        .where(F.col("videos") >= min_videos)
    )


def _pair_counts(facts: DataFrame, min_videos: int) -> tuple[DataFrame, int]:
    video_tags, num_tagged_videos = _tag_uses(facts)
    frequent_tags = _common_tags(video_tags, min_videos)
    memberships = look_up(video_tags, frequent_tags, ["tag"]).toDF(
        "group", "member", "value"
    )
    pairs = (
        frequent_pairs(memberships, min_videos)
        .select("a", "b", "shared")
        .toDF("tag_a", "tag_b", "videos")
    )
    pairs = look_up(pairs, frequent_tags.toDF("tag_a", "videos_a"), ["tag_a"])
    return (
        look_up(pairs, frequent_tags.toDF("tag_b", "videos_b"), ["tag_b"]),
        num_tagged_videos,
    )


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tag pairs that co-occur on trending videos.

    One row per pair found on at least three videos, with ``tag_a < tag_b``. A ``lift`` of 1 means the
    tags are independent.
    """
    return pairs_with_lift(read_facts(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report communities of frequently co-occurring tags.

    One row per tag in a pair with at least three shared videos and a lift of at least 3. Each
    community is labelled with one of its tags.
    """
    return cluster_tags(read_facts(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent tag itemsets of any size across trending videos.

    One row per set of two or more tags found on at least three videos and at least 0.1% of all tagged
    videos. ``tags`` is a sorted JSON array.
    """
    return frequent_sets(read_facts(spark, data_dir))
