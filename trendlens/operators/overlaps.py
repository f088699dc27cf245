"""Exact co-occurrence counts for pairs of members, without expanding large groups into all their pairs.

The input has one row per ``group`` and ``member``, such as a video and a country that it charted in.
The counts are the product of that sparse matrix with its transpose, computed in tiles:

* Members are hash-partitioned into enough blocks to keep the cost of each tile (a pair of blocks)
  fixed. This splits a large group into slices and distributes it across all tiles.
* A task multiplies one tile with numpy. It has the complete count for each pair in the tile, so it
  emits only the pairs that meet the threshold or are in a member's top k.
* A *wide* group, whose cost alone exceeds the tile budget, is *deferred*: instead of being expanded,
  it is added to the counts of candidate pairs generated elsewhere. Pairs that share only wide groups
  are found by cheaper methods.
* If groups are so small that slices would have only one or two entries, frequent pairs use a self-join.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators import tiles
from trendlens.operators.joins import look_up
from trendlens.operators.ranking import top_k
from trendlens.workspace import materialize

TILE_WORK = 1_000_000
_MIN_BLOCKS = 4
_MIN_SLICE = 3


def frequent_pairs(
    entries: DataFrame, min_shared: int, tile_budget: int = TILE_WORK
) -> DataFrame:
    """Return the pairs ``a`` < ``b`` that co-occur in at least ``min_shared`` groups.

    ``entries`` must also have an integer ``value``. Across a pair's ``shared`` groups, ``a_lower`` and
    ``b_lower`` count how often each member has the lower value, and ``value_gap`` sums b's value minus a's.
    """
    narrow, wide, cost = _split_by_group_width(
        entries.select("group", "member", F.col("value").cast("bigint")), tile_budget
    )
    if wide is None and cost <= narrow.count() * _MIN_SLICE * _block_count(
        cost / tile_budget
    ):
        return _joined_pairs(narrow).where(F.col("shared") >= min_shared)
    if wide is not None:
        # Prefix filter: a frequent pair's narrowest shared group is not among either member's min_shared - 1 widest.
        widest = top_k(wide, ["member"], [F.desc("width"), "group"], min_shared - 1)
        wide = wide.join(
            widest.select("member", "group", "place"), ["member", "group"], "left"
        )
        wide = materialize(wide.withColumn("meets", F.isnull("place")))
        cost += _estimate_work(wide.where("meets"))[0]
    schema = "a string, b string, shared bigint, a_lower bigint, b_lower bigint, value_gap bigint"
    return _apply_tile_kernel(
        narrow,
        wide,
        cost / tile_budget,
        lambda tile: tiles.frequent_pairs_kernel(tile, min_shared),
        schema,
    )


def nearest_members(
    entries: DataFrame, k: int, tile_budget: int = TILE_WORK
) -> DataFrame:
    """Return the ``k`` nearest neighbours (``other``) of each ``member``, ranked by ``place``.

    ``entries`` must also have each member's ``size``. ``similarity`` is the Jaccard index: the number
    of ``shared`` groups divided by the size of the union. Ties are broken by name.
    """
    entries = entries.select(
        "group", "member", F.col("size").cast("bigint").alias("value")
    )
    narrow, wide, cost = _split_by_group_width(entries, tile_budget)
    deferred = None if wide is None else wide.withColumn("meets", F.lit(False))
    schema = "member string, other string, shared bigint, similarity double"
    candidates = _apply_tile_kernel(
        narrow,
        deferred,
        cost / tile_budget,
        lambda tile: tiles.nearest_members_kernel(tile, k),
        schema,
    )
    if wide is not None:
        candidates = (
            candidates.unionByName(_nearest_in_wide_groups(wide, k, tile_budget))
            .groupBy("member", "other")
            .agg(
                F.max("shared").alias("shared"), F.max("similarity").alias("similarity")
            )
        )
    return top_k(candidates, ["member"], [F.desc("similarity"), "other"], k)


def with_sizes(entries: DataFrame) -> DataFrame:
    """Add a ``size`` column with the number of groups each member belongs to."""
    return look_up(
        entries, entries.groupBy("member").agg(F.count("*").alias("size")), ["member"]
    )


def _estimate_work(entries: DataFrame) -> tuple[float, float]:
    """Return the total and the maximum per-group cost of pair expansion, measured as group size squared."""
    group_costs = entries.groupBy("group").agg(F.pow(F.count("*"), 2).alias("work"))
    return group_costs.agg(F.sum("work"), F.max("work")).fillna(0).first()


def _split_by_group_width(
    entries: DataFrame, tile_budget: int
) -> tuple[DataFrame, DataFrame | None, float]:
    """Return narrow-group entries, wide-group entries with their ``width`` (or None), and the narrow groups' cost."""
    entries = materialize(entries)
    total_cost, max_group_cost = _estimate_work(entries)
    if max_group_cost <= tile_budget:
        return entries, None, total_cost
    widths = (
        entries.groupBy("group")
        .agg(F.count("*").alias("width"))
        .where(F.pow("width", 2) > tile_budget)
    )
    entries = materialize(look_up(entries, widths, ["group"], "left"))
    narrow = entries.where(F.isnull("width"))
    return narrow, entries.where(F.isnotnull("width")), _estimate_work(narrow)[0]


def _block_count(num_tiles: float) -> int:
    return max(_MIN_BLOCKS, math.ceil(math.sqrt(num_tiles)))


def _joined_pairs(entries: DataFrame) -> DataFrame:
    """Compute the :func:`frequent_pairs` aggregates for all pairs by self-join. Nulls sort last, as in a tile."""
    left, right = (
        entries.select("group", "member", "value").toDF("group", side, f"value_{side}")
        for side in "ab"
    )
    diff = F.col("value_b") - F.col("value_a")
    return (
        left.join(right, "group")
        .where(F.coalesce(F.col("a") < F.col("b"), F.isnotnull("a")))
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("shared"),
            F.count_if(diff > 0).alias("a_lower"),
            F.count_if(diff < 0).alias("b_lower"),
            F.sum(diff).alias("value_gap"),
        )
    )


def _apply_tile_kernel(
    narrow: DataFrame,
    wide: DataFrame | None,
    num_tiles: float,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each tile. In wide groups, only entries flagged ``meets`` generate candidate pairs."""
    num_blocks = _block_count(num_tiles)
    left_block = F.col("left_block")
    right_block = F.col("right_block")

    def slice_by_block(entries: DataFrame) -> list[DataFrame]:
        slices = entries.groupBy(
            "group", F.pmod(F.xxhash64("member"), F.lit(num_blocks))
        ).agg(F.sort_array(F.collect_list(F.struct("member", "value", "meets"))))
        return [
            slices.toDF("group", f"{side}_block", side) for side in ("left", "right")
        ]

    left, right = slice_by_block(narrow.withColumn("meets", F.lit(True)))
    slice_pairs = left.join(right, "group")
    if wide is not None:
        # Include the tile in the join key to distribute a wide group across partitions before pairing.
        left, right = slice_by_block(wide)
        left = left.withColumn(
            "right_block", F.explode(F.sequence(left_block, F.lit(num_blocks - 1)))
        )
        right = right.withColumn(
            "left_block", F.explode(F.sequence(F.lit(0), right_block))
        )
        slice_pairs = slice_pairs.unionByName(
            left.join(right, ["group", "left_block", "right_block"])
        )
    return (
        slice_pairs.where(
            (left_block < right_block)
            | ((left_block == right_block) & (F.size("left") > 1))
        )
        # Members of many groups produce duplicate slice pairs, so send each pair once with a weight.
        .groupBy("left_block", "right_block", "left", "right")
        .agg(F.count("*").alias("weight"))
        .groupBy("left_block", "right_block")
        .applyInArrow(kernel, schema)
    )


def _nearest_in_wide_groups(wide: DataFrame, k: int, tile_budget: int) -> DataFrame:
    """Return candidates covering each member's nearest neighbours that share only wide groups with it.

    Members with identical wide groups form an equivalence class, represented by its smallest member
    (the ``leader``), and only leaders are paired. Among members that share the same number of groups
    with a class, those with the smallest size have the highest similarity.
    """
    signature = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (0, 1))
    )
    members = wide.groupBy("member", "value").agg(
        signature.alias("class"), F.count("*").alias("shared")
    )
    leaders = members.groupBy("class").agg(
        F.min(F.struct("value", "member"))["member"].alias("leader")
    )
    members = materialize(look_up(members, leaders, ["class"]).drop("class"))
    classes = members.where(F.col("member") == F.col("leader"))

    narrow, still_wide, cost = _split_by_group_width(
        wide.join(classes, "member", "left_semi").drop("width"), tile_budget
    )
    if still_wide is not None:
        still_wide, cost = (
            still_wide.withColumn("meets", F.lit(True)),
            cost + _estimate_work(still_wide)[0],
        )
    schema = "member string, other string, shared bigint"
    candidates = _apply_tile_kernel(
        narrow,
        still_wide,
        cost / tile_budget,
        lambda tile: tiles.smallest(tile, k + 1),
        schema,
    )
    candidates = candidates.union(classes.select("member", "leader", "shared")).toDF(
        "leader", "other_leader", "shared"
    )

    smallest_members = top_k(members, ["leader"], ["value", "member"], k + 1).select(
        "leader", "member", "value"
    )
    candidates = look_up(
        candidates,
        smallest_members.toDF("other_leader", "other", "other_value"),
        ["other_leader"],
    )
    candidates = top_k(
        candidates, ["leader", "shared"], ["other_value", "other"], k + 1
    )
    union_size = F.col("value") + F.col("other_value") - F.col("shared")
    return (
        look_up(members.drop("shared"), candidates, ["leader"])
        .where(F.col("member") != F.col("other"))
        .select(
            "member",
            "other",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )
