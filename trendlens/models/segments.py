"""Segment countries using k-means on the category distribution of their charts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.facts import filter_not_null
from trendlens.operators.joins import look_up
from trendlens.operators.ranking import number_rows
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize


def country_segments(
    facts: DataFrame,
    k: int = 6,
    seed: int = 0,
    num_runs: int = 2,
    num_partitions: int = 8,
) -> DataFrame:
    """Return each country's ``cluster`` and its squared ``distance`` from the cluster centroid.

    Keeps the best of ``num_runs`` k-means runs. Clusters are numbered by their lowest country code.
    Random initialization depends only on ``seed`` and ``num_partitions``.
    """
    shares = materialize(_category_shares(facts))
    labels = materialize(
        _assign_clusters(shares, k, range(seed, seed + num_runs), num_partitions)
    )

    # One row per cluster, so at most k are collected and broadcast.
    clusters = labels.groupBy("label").agg(
        F.min("country_code").alias("founder"), F.count("*").alias("size")
    )
    ordered_labels = [row["label"] for row in clusters.orderBy("founder").take(k)]
    shares = look_up(
        shares, labels.join(F.broadcast(clusters), "label"), ["country_code"]
    )
    share, mean = F.col("share"), F.col("mean")
    centroids = shares.groupBy("label", "index").agg(
        _deterministic_sum(share / F.col("size")).cast("double").alias("mean")
    )
    squared_norms = centroids.groupBy("label").agg(
        _deterministic_sum(mean**2).alias("norm")
    )

    # Categories missing from a country have a share of 0, so each contributes mean**2 to the distance.
    distance = (
        F.col("norm")
        + _deterministic_sum((share - mean) ** 2)
        - _deterministic_sum(mean**2)
    )
    cluster = F.array_position(
        F.lit(ordered_labels).cast("array<int>"), F.col("label")
    ).cast("int")
    return (
        look_up(shares, centroids, ["label", "index"])
        .join(F.broadcast(squared_norms), "label")
        .groupBy("country_code", "entries", cluster.alias("cluster"), "norm")
        .agg(distance.cast("double").alias("distance"))
        .drop("norm")
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum values of at most 1 as decimals, so the result is independent of row order."""
    return F.sum(values.cast("decimal(22,20)"))


def _category_shares(facts: DataFrame) -> DataFrame:
    """Return each category's ``share`` of a country's ``entries``, with a zero-based category ``index``."""
    counts = materialize(
        filter_not_null(facts, "video_id", "category_id")
        .groupBy("country_code", "category_id")
        .agg(F.count_distinct("video_id").alias("videos"))
    )
    categories = number_rows(counts.select("category_id").distinct(), ["category_id"])
    totals = counts.groupBy("country_code").agg(F.sum("videos").alias("entries"))
    return look_up(
        look_up(counts, categories, ["category_id"]), totals, ["country_code"]
    ).selectExpr(
        "country_code",
        "entries",
        "INT(position - 1) AS index",
        "videos / entries AS share",
    )


def _assign_clusters(
    shares: DataFrame, k: int, seeds: range, num_partitions: int
) -> DataFrame:
    """Assign each country a cluster ``label`` using sparse vectors of its category shares."""
    num_countries, max_index = shares.agg(
        F.count_distinct("country_code"), F.max("index")
    ).first()
    if num_countries < 2 or k < 2:
        return shares.select("country_code", F.lit(0).alias("label")).distinct()
    to_vector = F.udf(
        lambda pairs: SparseVector(max_index + 1, pairs), VectorUDT(), useArrow=False
    )
    # Initialization samples per partition, so partitioning must not depend on the Spark cluster.
    vectors = materialize(
        shares.repartition(num_partitions, "country_code")
        .groupBy("country_code")
        .agg(to_vector(F.collect_list(F.struct("index", "share"))).alias("features"))
        .sortWithinPartitions("country_code")
    )
    # Only the row solver handles fewer distinct vectors than clusters.
    k_means = KMeans(k=k, maxIter=100, tol=1e-9, solver="row", predictionCol="label")
    models = [k_means.setSeed(seed).fit(vectors) for seed in seeds]
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(vectors).drop("features")


def cluster_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into six segments with similar category distributions.

    Returns one row per country. The features are each category's share of the country's ``entries``,
    its distinct (video, category) pairs.
    """
    return country_segments(read_facts(spark, data_dir))
