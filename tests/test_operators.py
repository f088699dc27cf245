"""Tests of the generic operators against brute-force references, above and below each size threshold."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparing import assert_same_rows
from trendlens.operators import graphs, overlaps, ranking
from trendlens.operators.chains import START, traverse_chains
from trendlens.operators.itemsets import frequent_itemsets
from trendlens.operators.joins import look_up


@pytest.fixture
def many_tasks(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_lookup_uses_skew_join_for_hot_key(many_tasks):
    many_tasks.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    many_tasks.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    many_tasks.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    join_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 500)
    df = many_tasks.range(30_000, numPartitions=6).select(
        join_key.alias("key"), F.xxhash64("id")
    )
    joined_df = look_up(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def make_scores() -> list[tuple]:
    rng = random.Random(1)
    groups = [None, "a", "b", *["hot"] * 6]
    values = [None, *range(-3, 20)]
    return [(n, rng.choice(groups), rng.choice(values)) for n in range(400)] + [
        (400, "one", 5)
    ]


def test_ranks_are_consecutive_across_range_partitions(many_tasks):
    df = make_df(many_tasks, "id int, group string, value int", make_scores())
    group_sizes = Counter(group for _, group, _ in make_scores())
    ranks = Counter()
    expected = []
    for row_id, group, _ in reversed(make_scores()):
        ranks[group] += 1
        expected.append((row_id, ranks[group], group_sizes[group]))
    ranked_df = ranking.rank_in_groups(df, ["group"], [F.desc("id")])
    assert_same_rows(ranked_df.select("id", "rank", "group_size"), expected)


def test_row_numbers_are_stable_after_shuffle_and_cache_loss(many_tasks):
    numbered_df = ranking.number_rows(
        many_tasks.range(500).repartition(3), [F.desc("id")]
    ).repartition(2)
    expected = [(row_id, 500 - row_id) for row_id in range(500)]
    assert_same_rows(numbered_df, expected)

    spark_env = many_tasks._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(many_tasks._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(numbered_df, expected)


def test_percentiles_are_exact(many_tasks):
    df = make_df(
        many_tasks,
        "id int, group string, value int",
        [*make_scores(), (401, "none", None)],
    )
    quantiles = {"low": 0, "median": 0.5, "p90": 0.9, "odd": 0.337, "high": 1}
    values_by_group = defaultdict(list)
    for _, group, value in make_scores():
        values_by_group[group] += [] if value is None else [value]
    expected = [
        (group, *np.quantile(values, list(quantiles.values())).tolist())
        for group, values in values_by_group.items()
    ]
    assert_same_rows(
        ranking.exact_percentiles(df, ["group"], "value", quantiles), expected
    )


def make_chain_links() -> list[tuple]:
    rng = random.Random(2)
    links = []
    for group in range(60):
        nodes = rng.sample([START, *"abcdefg"], rng.randint(1, 8))
        links += [
            (group, node, rng.choice([None, *"abcdefg"]), rng.randrange(4))
            for node in nodes
        ]
    for group, (length, last_target) in enumerate(
        [(16, None), (17, "3"), (31, "lost")], start=100
    ):
        nodes = [START, *map(str, range(1, length))]
        links += [
            (group, node, next_node, 2)
            for node, next_node in zip(nodes, [*nodes[1:], last_target])
        ]
    return links


def reference_chain_traversal(links: list[tuple]) -> list[tuple]:
    link_lookup = {
        (group, node): (next_node, weight) for group, node, next_node, weight in links
    }
    rows = []
    for group in {group for group, *_ in links}:
        path, node = [], START
        while (group, node) in link_lookup and node not in path:
            path.append(node)
            node = link_lookup[group, node][0]
        stop_reason = "end" if node is None else "loop" if node in path else "missing"
        weights = [link_lookup[group, visited][1] for visited in path]
        rows += [
            (group, link, step, sum(weights[:step]), stop_reason)
            for step, link in enumerate(path)
        ]
    return rows


@pytest.mark.parametrize("short_chain", [4, 64])
def test_traverses_chains_of_any_length(spark, short_chain):
    links_df = make_df(
        spark,
        "group int, link string, next_link string, weight int",
        make_chain_links(),
    )
    traversal_df = traverse_chains(links_df, ["group"], short_chain)
    assert_same_rows(
        traversal_df.select("group", "link", "step", "weight_before", "ending"),
        reference_chain_traversal(make_chain_links()),
    )


def make_memberships() -> dict[str, dict[int, int]]:
    """Return each member's value per group, with six large groups, a hot member and members with few other groups."""
    rng = random.Random(3)
    members = {
        name: {} for name in ["", "É", "～", "😀", *(f"m{n}" for n in range(60))]
    }
    for group in range(90):
        candidates = list(members) if group < 6 else list(members)[:35]
        size = len(candidates) - 7 * group if group < 6 else rng.randint(1, 6)
        for name in {"m0", *rng.sample(candidates, size)}:
            members[name][group] = rng.randrange(4)
    return {**members, "alone": {999: 0}}


@pytest.mark.parametrize(
    ("min_shared", "tile_work"), [(1, 200), (3, 200), (5, 200), (3, 10**6)]
)
def test_frequent_pairs(spark, min_shared, tile_work):
    members, expected = make_memberships(), []
    for a, b in combinations(sorted(members), 2):
        diffs = [
            members[b][group] - members[a][group]
            for group in members[a].keys() & members[b]
        ]
        if len(diffs) >= min_shared:
            signs = Counter(np.sign(diffs).tolist())
            expected.append((a, b, len(diffs), signs[1], signs[-1], sum(diffs)))
    rows = [
        (group, name, value)
        for name, groups in members.items()
        for group, value in groups.items()
    ]
    entries_df = make_df(spark, "group int, member string, value int", rows)
    assert_same_rows(
        overlaps.frequent_pairs(entries_df, min_shared, tile_work), expected
    )


@pytest.mark.parametrize("tile_work", [30, 200, 3500, 10**6])
def test_nearest_members(spark, tile_work):
    members = make_memberships()
    neighbors = defaultdict(list)
    for a, b in permutations(members, 2):
        if shared := len(members[a].keys() & members[b]):
            neighbors[a].append(
                (-shared / len(members[a].keys() | members[b]), b, shared)
            )
    expected = [
        (name, neighbor, shared, -neg_jaccard, rank)
        for name, candidates in neighbors.items()
        for rank, (neg_jaccard, neighbor, shared) in enumerate(
            sorted(candidates)[:3], start=1
        )
    ]
    rows = [(group, name) for name, groups in members.items() for group in groups]
    entries_df = overlaps.with_sizes(make_df(spark, "group int, member string", rows))
    assert_same_rows(overlaps.nearest_members(entries_df, 3, tile_work), expected)


@pytest.mark.parametrize("branch_items", [40, 10**6])
def test_frequent_itemsets_with_very_large_basket(spark, branch_items):
    rng = random.Random(7)
    baskets = [set(rng.sample("abcdefgh", rng.randint(1, 5))) for _ in range(80)]
    baskets += [{f"x{i}"} for i in range(1500)] * 2
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 6)
        for subset in combinations(sorted(basket), size)
    )
    baskets.append(set().union(*baskets))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = frequent_itemsets(
        make_df(spark, "basket int, item string", rows), 3, branch_items
    )
    assert_same_rows(
        itemsets_df.select(F.sort_array("items"), "count"),
        [
            (list(subset), count + 1)
            for subset, count in counts.items()
            if count + 1 >= 3
        ],
    )


def test_itemsets_of_few_large_baskets_are_spread_across_partitions(spark):
    entries_df = make_df(
        spark,
        "basket int, item string",
        [(basket, str(n)) for basket in range(3) for n in range(18)],
    )
    sizes = [
        row[1]
        for row in frequent_itemsets(entries_df, 3)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 2**18 - 1 and max(sizes) < sum(sizes) / 3


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    size = 20_000
    path_nodes = random.Random(4).sample(range(size), size)
    star_edges = [(size + 50, node) for node in range(size, 2 * size)]
    cycle_edges = [
        (2 * size + a, 2 * size + b)
        for a, b in [(0, 1), (1, 2), (2, 0), (1, 0), (9, 9)]
    ]
    edges_df = make_df(
        spark,
        "a int, b int",
        [*zip(path_nodes, path_nodes[1:]), *star_edges, *cycle_edges],
    )
    expected = [
        (node, node // size * size) for node in range(2 * size + 3) if node % size
    ]
    assert_same_rows(graphs.connected_components(edges_df), expected)


@pytest.mark.parametrize("few_nodes", [0, 1000])
def test_label_propagation(spark, few_nodes):
    rng = random.Random(5)
    edges = [
        (a, b, rng.randint(1, 3))
        for a, b in rng.sample(list(combinations(range(40), 2)), 70)
    ]
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight

    def select_label(node: int, labels: dict) -> int:
        votes = Counter({labels[node]: max(adjacency[node].values())})
        for neighbor, weight in adjacency[node].items():
            votes[labels[neighbor]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {node: node for node in adjacency}
    for _ in range(3):
        labels = {node: select_label(node, labels) for node in adjacency}
    labels_df = graphs.propagate_labels(
        make_df(spark, "a int, b int, weight int", edges), 3, few_nodes
    )
    assert_same_rows(labels_df, labels.items())
