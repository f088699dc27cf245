"""Traverse many chains of linked rows in parallel, with no limit on chain length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import look_up
from trendlens.workspace import materialize, materialize_as_table

START = ""

# Array positions are 1-based. These sentinels mark a missing link and the end of a chain.
_MISSING, _END = 0, -1


def traverse_chains(
    links: DataFrame, keys: Sequence[str], max_array_size: int = 1000
) -> DataFrame:
    """Return the links reachable from each group's start link.

    ``links`` has one row per group and ``link`` name, and the first link is named ``START``.
    ``next_link`` is null at the end of a chain, and ``weight`` must not be null. Reachable rows keep
    all their columns and gain three:

    * ``step``: the number of preceding links;
    * ``weight_before``: their cumulative weight;
    * ``ending``: why the group's traversal stopped: ``'end'``, ``'missing'`` or ``'loop'``.

    Groups of at most ``max_array_size`` links are collected into an array and traversed within one
    row. Larger groups stay distributed and are traversed by pointer doubling.
    """
    links = materialize(links)
    large_groups = (
        links.groupBy(*keys)
        .count()
        .where(F.col("count") > max_array_size)
        .select(*keys)
    )
    if large_groups.isEmpty():
        return _traverse_in_arrays(links, keys)
    short_chains = _traverse_in_arrays(
        look_up(links, large_groups, keys, "left_anti"), keys
    )
    long_chains = _traverse_by_pointer_doubling(
        materialize(look_up(links, large_groups, keys, "left_semi")), keys
    )
    return short_chains.unionByName(long_chains)


def _traverse_in_arrays(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_links = F.col("_group")

    def find_position(name: Column) -> Column:
        return F.coalesce(
            F.array_position(group_links["link"], name).cast("int"), F.lit(_END)
        )

    def advance(state: Column, _: Column) -> Column:
        next_state = F.struct(
            F.array_append(state["path"], state["next"]).alias("path"),
            find_position(F.element_at(group_links, state["next"])["next_link"]).alias(
                "next"
            ),
        )
        can_advance = (state["next"] > 0) & ~F.array_contains(
            state["path"], state["next"]
        )
        return F.when(can_advance, next_state).otherwise(state)

    initial_state = F.struct(
        F.array().cast("array<int>").alias("path"),
        find_position(F.lit(START)).alias("next"),
    )
    stop_position = F.col("_walk.next")
    stop_reason = (
        F.when(stop_position == _END, "end")
        .when(stop_position == _MISSING, "missing")
        .otherwise("loop")
    )
    reachable = F.transform(
        "_walk.path", lambda position: F.element_at(group_links, position)
    )
    weight_before = F.aggregate(
        F.slice("_weights", 1, F.col("step")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    value_columns = [name for name in links.columns if name not in keys]
    return (
        links.groupBy(*keys)
        .agg(F.collect_list(F.struct(*value_columns)).alias("_group"))
        .withColumn("_walk", F.aggregate(group_links, initial_state, advance))
        .select(*keys, reachable.alias("_reached"), stop_reason.alias("ending"))
        .select(
            *keys,
            "ending",
            F.col("_reached.weight").alias("_weights"),
            F.posexplode("_reached").alias("step", "_link"),
        )
        .select(
            *keys, "_link.*", "step", weight_before.alias("weight_before"), "ending"
        )
    )


def _traverse_by_pointer_doubling(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Traverse chains by doubling the visited prefix and the jump length on each iteration."""
    link_key = [*keys, "link"]
    reachable = links.where(F.col("link") == START).select(
        *link_key,
        F.lit(0).alias("step"),
        F.lit(0).cast("bigint").alias("weight_before"),
    )
    jumps = links.where(F.col("next_link").isNotNull()).select(
        *link_key,
        F.col("next_link").alias("target"),
        F.col("weight").cast("bigint").alias("span"),
    )
    jump_length = 1
    while True:
        jump_targets = reachable.join(jumps, link_key).select(
            *keys,
            F.col("target").alias("link"),
            (F.col("step") + jump_length).alias("step"),
            (F.col("weight_before") + F.col("span")).alias("weight_before"),
        )
        reachable = materialize_as_table(
            reachable.unionByName(jump_targets)
            .groupBy(*link_key)
            .agg(
                F.min("step").alias("step"),
                F.min_by("weight_before", "step").alias("weight_before"),
            )
        )
        jump_length *= 2
        if reachable.where(F.col("step") == jump_length - 1).isEmpty():
            break
        next_jumps = jumps.toDF(*keys, "target", "_onward_target", "_onward_span")
        jumps = materialize_as_table(
            look_up(jumps, next_jumps, [*keys, "target"]).select(
                *link_key,
                F.col("_onward_target").alias("target"),
                (F.col("span") + F.col("_onward_span")).alias("span"),
            )
        )

    visited = reachable.join(links, link_key, "left")
    is_missing = F.col("weight").isNull()
    stop_reasons = visited.groupBy(*keys).agg(
        F.when(F.bool_or(is_missing), "missing")
        .when(F.bool_or(F.col("next_link").isNull()), "end")
        .otherwise("loop")
        .alias("ending")
    )
    return look_up(visited.where(~is_missing), stop_reasons, keys)
