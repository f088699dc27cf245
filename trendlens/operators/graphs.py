"""Graph algorithms implemented as iterative joins. Partial aggregation handles high-degree nodes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.measures import deterministic_max_by
from trendlens.operators.joins import look_up
from trendlens.workspace import materialize, materialize_as_table

# Maximum node count for broadcasting per-node values. Larger graphs use regular joins.
MAX_BROADCAST_NODES = 200_000
_PASSES_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the two-column ``edges`` to its ``component``.

    A component is identified by its smallest node (the root), which has no row in the output.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A path graph converges in a logarithmic number of iterations.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize_as_table(edges.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize_as_table(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = look_up(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = look_up(edges, min_neighbours, ["high"])
    return joined.select(node.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def propagate_labels(
    edges: DataFrame, iterations: int, max_broadcast_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Return the ``label`` of each ``node`` after synchronous, weighted label propagation.

    ``edges`` has one row per undirected edge, with columns ``a``, ``b`` and ``weight``. Each node
    starts with its own ID as its label, then adopts the label with the most votes, breaking ties by
    the smallest label. It also votes for its current label with its maximum edge weight, which
    prevents pairs of nodes from swapping labels indefinitely.
    """
    labels, update_labels = _first_pass(edges, max_broadcast_nodes)
    for iteration in range(1, iterations):
        labels = update_labels(
            materialize(labels) if iteration % _PASSES_PER_CHECKPOINT == 0 else labels
        )
    return materialize(labels)


def propagate_labels_until_stable(
    edges: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Propagate labels as in :func:`propagate_labels` until they match those from two iterations earlier.

    On an undirected graph, voting always reaches a fixed point or oscillates with period 2.
    """
    labels, update_labels = _first_pass(edges, max_broadcast_nodes)
    labels = materialize_as_table(update_labels(labels))
    while True:
        previous_labels = labels
        labels = materialize_as_table(update_labels(update_labels(labels)))
        if labels.exceptAll(previous_labels).isEmpty():
            return labels


def _first_pass(
    edges: DataFrame, max_broadcast_nodes: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the labels after the first iteration and a function that runs one more iteration."""
    a, b = F.col("a"), F.col("b")
    node_voter_pairs = (
        F.struct(node.alias("node"), voter.alias("voter"))
        for node in (a, b)
        for voter in (a, b)
    )
    vote_weights = materialize(
        edges.select(F.inline(F.array(*node_voter_pairs)), "weight")
        .groupBy("node", "voter")
        .agg(F.max("weight").alias("weight"))
    )
    use_broadcast = (
        vote_weights.where(F.col("node") == F.col("voter")).count()
        <= max_broadcast_nodes
    )

    def update_labels(labels: DataFrame) -> DataFrame:
        voters = labels.toDF("voter", "label")
        return _select_top_labels(
            look_up(
                vote_weights,
                F.broadcast(voters) if use_broadcast else voters,
                ["voter"],
            )
        )

    return (
        _select_top_labels(vote_weights.withColumn("label", F.col("voter"))),
        update_labels,
    )


def _select_top_labels(votes: DataFrame) -> DataFrame:
    vote_totals = votes.groupBy("node", "label").agg(F.sum("weight").alias("votes"))
    return vote_totals.groupBy("node").agg(deterministic_max_by("label", "votes"))
