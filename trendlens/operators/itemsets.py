"""Frequent itemset mining by pattern growth, with bounded task sizes.

A branch is the conditional database of an itemset: the suffixes of the baskets that contain it. Branches
are split on their next item until both their input and their potential output fit in one task. MLlib's
FP-growth is unsuitable here: one long basket overflows its stack, and it never splits a large branch.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import look_up
from trendlens.workspace import materialize, materialize_as_table

BRANCH_ITEMS = 1_000_000
BRANCH_SETS = 50_000
_SETS_PER_BATCH = 10_000


def frequent_itemsets(
    entries: DataFrame, min_count: int, max_branch_items: int = BRANCH_ITEMS
) -> DataFrame:
    """Return every itemset (``items``) found in at least ``min_count`` baskets, with its support ``count``.

    ``entries`` has one row per ``basket`` and ``item``. Infrequent items are dropped before baskets are
    aggregated into arrays, which bounds basket length by the number of entries divided by ``min_count``.
    """
    frequent_items = entries.groupBy("item").count().where(F.col("count") >= min_count)
    # Sort by ascending support so that the most frequent items have the shortest suffixes.
    items_by_support = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    branches = (
        look_up(entries, frequent_items, ["item"])
        .groupBy("basket")
        .agg(items_by_support.alias("rest"))
        .select(
            F.array().cast("array<string>").alias("items"),
            "rest",
            F.lit(1).alias("count"),
        )
    )

    # Upper bound on output size: each frequent itemset is a subset of at least min_count baskets.
    itemset_bound = (
        F.sum(F.least("count", F.lit(min_count)) * F.pow(2, F.size("rest"))) / min_count
    )
    is_large = (F.sum(F.size("rest")) > max_branch_items) | (
        itemset_bound > BRANCH_SETS
    )
    results = []
    while True:
        branches = materialize_as_table(_split_branches(branches))
        itemsets = materialize(
            branches.groupBy("items")
            .agg(F.sum("count").alias("count"), is_large.alias("is_large"))
            .where(F.col("count") >= min_count)
        )
        branches = branches.where(F.size("rest") > 0)
        small_branch_keys = itemsets.where("NOT is_large").select("items")
        large_branch_keys = itemsets.where("is_large").select("items")
        results += [
            itemsets.drop("is_large"),
            _mine_branches(look_up(branches, small_branch_keys, ["items"]), min_count),
        ]
        if large_branch_keys.isEmpty():
            return reduce(DataFrame.union, results)
        branches = _prune_branches(
            look_up(branches, large_branch_keys, ["items"]), min_count
        )


def _prune_branches(branches: DataFrame, min_count: int) -> DataFrame:
    """Drop items whose support within their branch is below ``min_count``."""
    frequent_items = (
        branches.select("items", F.explode("rest").alias("item"), "count")
        .groupBy("items", "item")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_count)
        .groupBy("items")
        .agg(F.collect_list("item").alias("common"))
    )
    return look_up(branches, frequent_items, ["items"]).select(
        "items", F.array_intersect("rest", "common").alias("rest"), "count"
    )


def _split_branches(branches: DataFrame) -> DataFrame:
    """Extend each branch's prefix by each suffix item, combining identical suffixes before the shuffle."""
    return (
        branches.select("*", F.posexplode("rest").alias("index", "item"))
        .groupBy(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("count").alias("count"))
    )


def _mine_branches(branches: DataFrame, min_count: int) -> DataFrame:
    schema = pa.schema({"items": pa.list_(pa.string()), "count": pa.int64()})

    def mine_branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch = pa.Table.from_batches(list(batches))
        basket_counts = dict(
            zip(map(tuple, branch["rest"].to_pylist()), branch["count"].to_pylist())
        )
        itemsets = _grow_itemsets(branch["items"][0].as_py(), basket_counts, min_count)
        while rows := list(islice(itemsets, _SETS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    # A branch is much smaller than its output, so prevent Spark from coalescing partitions by input size.
    num_partitions = int(branches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_branch = branches.repartition(num_partitions, "items").groupBy("items")
    return by_branch.applyInArrow(mine_branch, "items array<string>, count bigint")


def _grow_itemsets(
    prefix: list[str], basket_counts: Mapping[tuple, int], min_count: int
) -> Iterator[dict]:
    item_counts = Counter()
    branches = defaultdict(Counter)
    for basket, count in basket_counts.items():
        item_counts.update(dict.fromkeys(basket, count))
    for basket, count in basket_counts.items():
        frequent_items = tuple(
            item for item in basket if item_counts[item] >= min_count
        )
        for index, item in enumerate(frequent_items):
            branches[item][frequent_items[index + 1 :]] += count
    for item, branch in branches.items():
        yield {"items": [*prefix, item], "count": item_counts[item]}
        yield from _grow_itemsets([*prefix, item], branch, min_count)
