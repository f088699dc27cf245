"""Rank countries by influence using PageRank on the leader-follower graph.

A country has an edge to another for each video that charted in the other first. The edge count is
quadratic in the countries per video, so edges are never materialized. Instead, a running sum per video
propagates each country's score contribution to all countries where that video charted earlier.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.measures import total
from trendlens.operators.facts import first_chart_dates
from trendlens.operators.graphs import MAX_BROADCAST_NODES
from trendlens.operators.joins import look_up
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize, materialize_as_table

DAMPING = 0.85
_STEPS_PER_CYCLE = 7
_MAX_CYCLES = 100
_ROUTES_PER_TASK = 2_000_000


def influence_scores(
    facts: DataFrame, tolerance: float = 1e-9, few_countries: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Compute each country's ``leads`` and ``follows`` counts and PageRank ``score``. Scores sum to 1.

    Converges when the maximum relative score change from another iteration is at most ``tolerance``.
    """
    countries = materialize(facts.select("country_code").distinct())
    n = max(countries.count(), 1)
    use_broadcast = n <= few_countries

    arrivals = materialize_as_table(
        first_chart_dates(facts).select(
            "video_id", "country_code", F.unix_date("arrival").alias("day")
        )
    )
    # Count later arrivals to get leads (in-degree), then negate the day to get follows (out-degree).
    lead_counts = _propagate_scores(arrivals.withColumn("amount", F.lit(1)))
    time_reversed = lead_counts.withColumnRenamed("received", "leads").withColumn(
        "day", -F.col("day")
    )
    degrees = materialize(
        _propagate_scores(time_reversed)
        .unionByName(countries, allowMissingColumns=True)
        .groupBy("country_code")
        .agg(total("leads").alias("leads"), total("received").alias("follows"))
    )
    routes = materialize_as_table(_build_routes(arrivals, degrees, n))
    if use_broadcast:
        routes = _cache_by_video(routes)

    scores = countries.withColumn("score", F.lit(1 / n))
    try:
        for _ in range(_MAX_CYCLES):
            history = scores.toDF("country_code", "score_0")
            for _ in range(_STEPS_PER_CYCLE):
                history = materialize_as_table(
                    _power_iteration_step(routes, history, n, use_broadcast)
                )
            scores, residual = _extrapolate(history)
            if residual <= tolerance:
                return degrees.join(scores, "country_code")
    finally:
        routes.unpersist()
    raise RuntimeError(f"The scores did not settle; they still move by {residual:.1e}")


def _cache_by_video(routes: DataFrame) -> DataFrame:
    """Cache ``routes``, partitioned and sorted to match the per-video running sum window."""
    partitions = max(
        routes.count() // _ROUTES_PER_TASK,
        routes.sparkSession.sparkContext.defaultParallelism,
    )
    routes = (
        routes.repartition(partitions, "video_id")
        .sortWithinPartitions("video_id", F.desc("day"))
        .persist()
    )
    # The planner only uses a cache's partitioning and sort order once it is materialized.
    routes.count()
    return routes


def _power_iteration_step(
    routes: DataFrame, history: DataFrame, n: int, use_broadcast: bool
) -> DataFrame:
    """Run one power iteration and append the new score column to ``history``.

    ``use_broadcast`` is set when there are few countries, which also bounds the rows per video. Scores
    are then broadcast to avoid shuffling ``routes``; only partial sums per country are shuffled.
    """
    score_cols = history.columns[1:]
    latest_scores = history.select("country_code", F.col(score_cols[-1]).alias("score"))
    scored = look_up(
        routes,
        F.broadcast(latest_scores) if use_broadcast else latest_scores,
        ["country_code"],
    )
    contribs = scored.withColumn("amount", F.col("score") * F.col("part"))
    propagated = (
        contribs.withColumn("received", _later_amounts())
        if use_broadcast
        else _propagate_scores(contribs)
    )
    score = (1 - DAMPING) / n + DAMPING * total("received")
    return (
        propagated.select("country_code", "received")
        .unionByName(history, allowMissingColumns=True)
        .groupBy("country_code")
        .agg(
            *(F.max(name).alias(name) for name in score_cols),
            score.alias(f"score_{len(score_cols)}"),
        )
    )


def _extrapolate(history: DataFrame) -> tuple[DataFrame, float]:
    """Apply reduced-rank extrapolation and return the scores and their maximum relative residual.

    Finds the weighted sum of iterates that minimizes the residual, using only inner products of their
    deltas. This saves half the iterations, or most of them when countries form loosely connected clusters.
    """
    scores = [F.col(name) for name in history.columns[1:]]
    deltas = [current - previous for previous, current in zip(scores, scores[1:])]
    inner_products = history.agg(
        *(total(a * b) for a in deltas for b in deltas)
    ).first()
    gram = np.reshape(inner_products, (len(deltas), len(deltas)))
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return history.select("country_code", scores[-1].alias("score")), 0.0
    regularized_gram = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(deltas))
    weights = np.linalg.solve(regularized_gram, 1 / norms) / norms

    def weighted_average(columns: list[Column]) -> Column:
        return sum(
            column * float(weight)
            for column, weight in zip(columns, weights / weights.sum())
        )

    residual = history.agg(F.max(F.abs(weighted_average(deltas) / scores[-1]))).first()[
        0
    ]
    return (
        history.select("country_code", weighted_average(scores[1:]).alias("score")),
        residual,
    )


def _build_routes(arrivals: DataFrame, degrees: DataFrame, n: int) -> DataFrame:
    """Add the edge weight ``part``: the fraction of a country's score sent to each earlier arrival.

    Dangling nodes (countries that follow no other) distribute their score uniformly. This is modelled
    as a synthetic video with a null ID that reaches every country on day 0 and dangling nodes on day 1.
    """
    weighted_arrivals = look_up(
        arrivals, degrees.drop("leads"), ["country_code"]
    ).select(
        "video_id",
        "country_code",
        "day",
        F.try_divide(F.lit(1), "follows").alias("part"),
    )
    all_nodes = degrees.select("country_code", F.lit(0).alias("day"))
    dangling_nodes = degrees.where(F.col("follows") == 0).select(
        "country_code", F.lit(1).alias("day"), F.lit(1 / n).alias("part")
    )
    return weighted_arrivals.unionByName(
        all_nodes, allowMissingColumns=True
    ).unionByName(dangling_nodes, allowMissingColumns=True)


def _propagate_scores(arrivals: DataFrame) -> DataFrame:
    """Add a ``received`` column: the sum of ``amount`` over later arrivals of the same video.

    Pre-aggregates so the window has one row per day, regardless of the number of countries per video.
    """
    daily_totals = arrivals.groupBy("video_id", "day").agg(
        F.sum("amount").alias("amount")
    )
    daily_totals = daily_totals.select(
        "video_id", "day", _later_amounts().alias("received")
    )
    return look_up(arrivals, daily_totals, ["video_id", "day"])


def _later_amounts() -> Column:
    video_window = Window.partitionBy("video_id").orderBy(F.desc("day"))
    return F.sum("amount").over(
        video_window.rangeBetween(Window.unboundedPreceding, -1)
    )


def country_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score countries with PageRank, so those followed by influential countries score higher.

    One row per country in the fact table. ``follows`` counts how often one of its videos charted in
    another country first, and ``leads`` counts the reverse.
    """
    return influence_scores(read_facts(spark, data_dir))
