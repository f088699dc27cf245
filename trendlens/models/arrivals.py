"""Predict which videos trending elsewhere will reach a country's chart next, based on its neighbours.

A candidate's score is its affinity (``pull``) times its freshness. Affinity sums the follow rates of the
neighbours where the video charted (how often their videos reach the country), plus a global popularity
term. Freshness is the historical number of further arrivals within the horizon for videos of the same age.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.measures import total
from trendlens.models.fitting import days_before_latest, deterministic_sum
from trendlens.operators.facts import filter_not_null
from trendlens.operators.joins import look_up
from trendlens.operators.overlaps import frequent_pairs
from trendlens.operators.ranking import number_rows, top_k
from trendlens.schemas import STAY_KEY
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize, materialize_as_table

# Affinity of a video that charts in every country, excluding neighbour contributions.
_GLOBAL_POPULARITY_WEIGHT = 3.0
# Two countries are neighbours if their shared video count and its z-score against chance meet these thresholds.
# The number of neighbours is not capped. Overlap expected by chance is covered by the global popularity term.
_MIN_SHARED_VIDEOS = 5
_MIN_Z_SCORE = 2
_POSITIONS_PER_ROW = 1000
_CANDIDATES_PER_TASK = 2_000_000


def predict_arrivals(facts: DataFrame, k: int = 10, horizon_days: int = 3) -> DataFrame:
    """Predict each country's ``k`` most likely arrivals as of ``horizon_days`` before the latest date.

    ``hit`` indicates whether the video actually arrived. It is the only column that uses data after the cutoff.
    """
    cutoff = days_before_latest(facts, horizon_days)
    stays = materialize(
        filter_not_null(facts, "video_id")
        .groupBy(*STAY_KEY)
        .agg(
            F.min("extract_date").alias("arrival"),
            F.bool_or(F.col("extract_date") == cutoff).alias("is_current"),
        )
    )
    history = stays.where(F.col("arrival") <= cutoff)
    videos = _current_videos(history, cutoff, horizon_days)
    # Videos with the same age and country count share a score bucket (grade). There are few buckets at any scale.
    bucket_cols = ["freshness", "base_score"]
    buckets = materialize(
        videos.groupBy(*bucket_cols).agg(F.min("position").alias("grade"))
    )
    videos = videos.join(F.broadcast(buckets), bucket_cols).select(
        "video_id", "position", "grade"
    )
    seen = materialize_as_table(
        _collect_lists_by_country(history.join(videos, "video_id"))
    )

    rates = materialize_as_table(_follow_rates(history))
    neighbour_lists = look_up(
        rates, seen.withColumnRenamed("country_code", "source"), ["source"]
    ).drop("source")
    global_lists = _collect_lists_by_country(
        _top_global_candidates(history, seen, videos, k)
    ).withColumn("rate", F.lit(0.0))
    n_partitions = math.ceil(
        neighbour_lists.agg(total("videos")).first()[0] / _CANDIDATES_PER_TASK
    )
    candidates = _score_unseen_videos(
        neighbour_lists.unionByName(global_lists), seen, n_partitions
    ).join(F.broadcast(buckets), "grade")

    # Video ids break ties. Join them only to candidates whose score ranks in the top k.
    top_candidates = (
        candidates.withColumn(
            "score", F.col("pull") * F.col("freshness") + F.col("base_score")
        )
        .withColumn(
            "rank",
            F.rank().over(Window.partitionBy("country_code").orderBy(F.desc("score"))),
        )
        .where(F.col("rank") <= k)
        .join(videos.drop("grade"), "position")
    )
    predictions = top_k(
        top_candidates, ["country_code"], [F.desc("score"), "video_id"], k
    ).join(stays, STAY_KEY, "left")
    return predictions.select(
        "country_code", "place", "video_id", F.isnotnull("arrival").alias("hit")
    )


def _collect_lists_by_country(df: DataFrame) -> DataFrame:
    """Aggregate to one row per country, with a ``videos`` count and arrays of ``position`` and ``grade``."""
    video = F.struct(
        *(F.col(name).cast("int").alias(name) for name in ("position", "grade"))
    )
    lists = df.groupBy("country_code").agg(
        F.sort_array(F.collect_list(video)).alias("all")
    )
    return lists.select(
        "country_code", F.size("all").alias("videos"), "all.position", "all.grade"
    )


def _score_unseen_videos(
    candidate_lists: DataFrame, seen: DataFrame, n_partitions: int
) -> DataFrame:
    """Compute ``pull`` for each video a country hasn't ``seen`` by summing ``rate`` over the lists containing it.

    Lists are shuffled as arrays and exploded only in the task that aggregates and ranks their videos.
    """
    n_partitions = max(
        n_partitions, candidate_lists.sparkSession.sparkContext.defaultParallelism
    )
    return (
        candidate_lists.withColumn("is_seen", F.lit(False))
        .unionByName(
            seen.withColumn("is_seen", F.isnotnull("country_code")),
            allowMissingColumns=True,
        )
        .repartition(n_partitions, "country_code")
        .select(
            "country_code",
            "rate",
            "is_seen",
            F.inline(F.arrays_zip("position", "grade")),
        )
        .groupBy("country_code", "position", "grade")
        .agg(
            deterministic_sum(F.col("rate")).alias("pull"),
            F.bool_or("is_seen").alias("is_seen"),
        )
        .where(~F.col("is_seen") & F.isnotnull("pull"))
    )


def _current_videos(history: DataFrame, cutoff: Column, horizon_days: int) -> DataFrame:
    """Return videos charting on the cutoff date, ranked (``position``) by score excluding neighbour contributions."""
    videos = history.groupBy("video_id").agg(
        F.min("arrival").alias("debut"), F.count_if("is_current").alias("width")
    )
    delay = F.col("delay")
    upcoming_by_age = (
        look_up(history, videos, ["video_id"])
        .groupBy(F.datediff("arrival", "debut").alias("delay"))
        .count()
        .withColumn("age", F.explode(F.sequence(delay - horizon_days, delay - 1)))
        .groupBy("age")
        .agg(F.sum("count").alias("upcoming"))
    )
    current = videos.where(F.col("width") > 0).withColumn(
        "age", F.datediff(cutoff, "debut")
    )
    freshness = F.coalesce("upcoming", F.lit(0)) + 1
    country_share = (
        F.col("width") / history.agg(F.count_distinct("country_code")).scalar()
    )
    scored = look_up(current, upcoming_by_age, ["age"], "left").select(
        "video_id",
        freshness.alias("freshness"),
        (freshness * country_share * _GLOBAL_POPULARITY_WEIGHT).alias("base_score"),
    )
    return number_rows(scored, [F.desc("base_score"), "video_id"])


def _follow_rates(history: DataFrame) -> DataFrame:
    """For each country and neighbour (``source``), compute the ``rate`` at which the source's videos also charted.

    The rate counts only shared videos in excess of the overlap expected by chance given both video counts.
    """
    video_counts = materialize(
        history.groupBy("country_code").agg(F.count("*").alias("size"))
    )
    n_countries = F.col("count").cast("double")
    cooccurrence_prob = (
        history.groupBy("video_id")
        .count()
        .agg(F.sum(n_countries * (n_countries - 1)) / F.sum(n_countries) ** 2)
    )
    entries = history.select("video_id", "country_code", F.lit(0)).toDF(
        "group", "member", "value"
    )
    pairs = frequent_pairs(entries, _MIN_SHARED_VIDEOS)
    for side in "ab":
        pairs = look_up(pairs, video_counts.toDF(side, f"size_{side}"), [side])
    excess = F.col("shared") - F.col("by_chance")
    directed_edges = (
        F.struct(
            F.col(source).alias("source"),
            F.col(target).alias("country_code"),
            (excess / F.col(f"size_{source}")).alias("rate"),
        )
        for source, target in ("ab", "ba")
    )
    return (
        pairs.withColumn(
            "by_chance",
            F.col("size_a") * (cooccurrence_prob.first()[0] or 0.0) * F.col("size_b"),
        )
        .where(excess >= _MIN_Z_SCORE * F.sqrt("by_chance"))
        .select(F.inline(F.array(*directed_edges)))
    )


def _top_global_candidates(
    history: DataFrame, seen: DataFrame, videos: DataFrame, k: int
) -> DataFrame:
    """Select enough globally top-ranked videos for each country to include ``k`` unseen ones.

    A video that charted in no neighbour has only its base score, so lower-ranked ones can't reach the top ``k``.
    """
    depths = (
        history.select("country_code", F.lit(0).alias("seen"))
        .union(seen.select("country_code", "videos"))
        .groupBy("country_code")
        .agg((F.sum("seen") + k).alias("depth"))
    )
    ranges = depths.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(_POSITIONS_PER_ROW)))
    )
    range_end = F.least("depth", F.col("first") + _POSITIONS_PER_ROW - 1)
    positions = ranges.repartition("country_code", "first").withColumn(
        "position", F.explode(F.sequence("first", range_end))
    )
    return positions.join(videos, "position").select(
        "country_code", "position", "grade"
    )


def recommend_next_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten videos most likely to reach each country's chart in the next three days.

    The cutoff is three days before the latest date. Candidates are videos charting on the cutoff date
    that had not yet charted in the country. ``hit`` indicates whether the prediction was correct.
    """
    return predict_arrivals(read_facts(spark, data_dir))
