"""Allow or block pages by URL rules, falling back to host link-graph scores when no rule matches.

Trust propagates from trusted hosts along outgoing links, as in Gyongyi et al., "Combating Web Spam with
TrustRank" (2004). Distrust propagates from blocked hosts back to hosts that link to them, as in Krishnan
and Raj, "Web Spam Detection with Anti-Trust Rank" (2006). Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.corpus import stored
from trendlens.llm.url_rules import ALLOW, BLOCK, Rules, apply_rules
from trendlens.llm.urls import extract_host, extract_linked_hosts, extract_path
from trendlens.operators.joins import look_up


@dataclass(frozen=True)
class UrlFilter:
    """Classify pages by the longest match in ``rules``, a list or a DataFrame; see :func:`apply_rules`.

    An unmatched page is blocked if its host's distrust reaches ``threshold`` and exceeds its trust. Seeds
    score at least 1 regardless of graph size. PageRank converges once an iteration adds at most ``tolerance``
    times the total seed weight. Each host's links are split into buckets of about ``part_links`` links.
    """

    rules: Rules = ()
    threshold: float = 0.05
    damping: float = 0.85
    tolerance: float = 1e-4
    part_links: int = 1024

    def __post_init__(self):
        if not isinstance(self.rules, DataFrame) and any(
            rule.verdict not in (ALLOW, BLOCK) for rule in self.rules
        ):
            raise ValueError(f"A verdict is either {ALLOW!r} or {BLOCK!r}")
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "The walks end only with a damping below 1 and a tolerance above 0"
            )

    def judge(self, pages: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

        ``seeds`` has ``host`` and ``verdict`` columns. If omitted, seeds are derived from the rules: a host is
        a blocked seed if most of its pages are blocked, and a trusted seed if some are allowed and none blocked.
        Hosts that appear only as link targets, as blocked hosts often do, are evaluated on their root path.

        A ``url`` that is null or lacks ``://`` gets an empty host and path, scores of 0, and is allowed.
        Null ``html`` yields no links. Duplicate rows are preserved, and other columns are not read.
        """
        classified = pages.select(
            "page_id",
            extract_host(F.col("url")).alias("host"),
            extract_path(F.col("url")).alias("path"),
        )
        classified = apply_rules(classified, self.rules)
        links = stored(extract_host_links(pages))
        scores = self.host_scores(
            links, self._seeds(classified, links) if seeds is None else seeds
        )
        classified = look_up(classified, scores, ["host"], "left").fillna(
            0.0, ["trust", "distrust"]
        )
        is_distrusted = (F.col("distrust") >= self.threshold) & (
            F.col("distrust") > F.col("trust")
        )
        return classified.withColumn(
            "verdict",
            F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)),
        )

    def host_scores(self, links: DataFrame, seeds: DataFrame) -> DataFrame:
        """Compute ``trust`` and ``distrust`` for each ``host`` reached from the ``seeds``.

        ``links`` must hold distinct (``source``, ``target``) pairs. Both personalized PageRanks run together on
        integer node IDs: each host has an even ID for trust and the next odd ID for distrust.
        Seeds are deduplicated, and those with a null host or an unknown verdict are ignored.
        """
        links = links.select("source", "target")
        seeds = stored(
            seeds.where(F.col("verdict").isin(ALLOW, BLOCK))
            .select("host", "verdict")
            .dropna()
            .distinct()
        )
        hosts = (
            seeds.select("host")
            .union(links.select(F.explode(F.array("source", "target"))))
            .distinct()
        )
        hosts = stored(hosts.withColumn("node", 2 * F.monotonically_increasing_id()))
        for endpoint in ("source", "target"):
            links = (
                look_up(links, hosts.toDF(endpoint, "node"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("node", endpoint)
            )
        edges = stored(links).selectExpr(
            "stack(2, source, target, target + 1, source + 1) AS (node, next)"
        )
        node = F.col("node")
        seed_nodes = seeds.join(hosts, "host").select(
            (node + (F.col("verdict") == BLOCK).cast("int")).alias("node")
        )

        ranks = self._ranks(edges, seed_nodes).withColumns(
            {"side": node % 2, "node": node - node % 2}
        )
        scores = (
            ranks.groupBy("node")
            .pivot("side", [0, 1])
            .sum("rank")
            .toDF("node", "trust", "distrust")
        )
        return stored(hosts.join(scores.fillna(0.0), "node").drop("node"))

    def _ranks(self, edges: DataFrame, seed_nodes: DataFrame) -> DataFrame:
        """Compute each reached ``node``'s ``rank``: 1 for a seed, plus damped contributions from its predecessors.

        Each iteration joins one row per adjacency-list bucket rather than one per edge. Bucketing also
        spreads high-degree nodes across tasks to avoid skew.
        """
        n_buckets = F.ceil(F.col("degree") / self.part_links)
        contribution = self.damping * F.col("rank") / F.col("degree")
        nodes = edges.groupBy("node").agg(F.count("*").alias("degree"))
        nodes = stored(
            nodes.join(seed_nodes.withColumn("rank", F.lit(1.0)), "node", "full")
        )
        adjacency = edges.join(nodes, "node").groupBy(
            "node", F.pmod(F.xxhash64("next"), n_buckets).alias("part")
        )
        adjacency = stored(adjacency.agg(F.collect_list("next").alias("next")))

        ranks = nodes.where(F.col("rank").isNotNull())
        total_rank = rank_delta = seed_weight = ranks.count()
        while rank_delta > self.tolerance * seed_weight:
            salted_ranks = ranks.withColumn(
                "part", F.explode(F.sequence(F.lit(0), n_buckets - 1))
            )
            contributions = (
                salted_ranks.join(adjacency, ["node", "part"])
                .select(F.explode("next"), contribution)
                .toDF("node", "rank")
            )
            grouped = contributions.unionByName(
                nodes, allowMissingColumns=True
            ).groupBy("node")
            ranks = stored(
                grouped.agg(
                    F.sum("rank").alias("rank"), F.max("degree").alias("degree")
                ).where("rank > 0")
            )
            rank_delta = ranks.agg(F.sum("rank")).first()[0] - total_rank
            total_rank += rank_delta
        return ranks

    def _seeds(self, classified: DataFrame, links: DataFrame) -> DataFrame:
        targets = links.select(
            F.col("target").alias("host"), F.lit("/").alias("path")
        ).distinct()
        root_pages = apply_rules(
            targets.join(classified.select("host").distinct(), "host", "left_anti"),
            self.rules,
        )
        n_allowed, n_blocked = (
            F.count_if(F.col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
        )
        verdict = F.when(2 * n_blocked > F.count("*"), BLOCK).when(
            (n_allowed > 0) & (n_blocked == 0), ALLOW
        )
        return (
            classified.drop("page_id")
            .union(root_pages)
            .groupBy("host")
            .agg(verdict.alias("verdict"))
        )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) links between hosts, excluding self-links."""
    links = pages.select(
        extract_host(F.col("url")).alias("source"),
        F.explode(extract_linked_hosts(F.col("html"))).alias("target"),
    )
    return links.where(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()
