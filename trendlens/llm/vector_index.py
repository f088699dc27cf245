"""Approximate nearest neighbour search by inner product, using balanced posting lists.

Based on Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor
Search" (2021). Vectors near a cluster boundary are replicated to several lists. A centroid graph,
held in memory by every task, finds a query's nearest lists, which are then pruned by their distance
relative to the nearest one. The posting lists are a Spark table that the queries are joined to.

Input rows have a ``vec_id`` and an ``embedding``; other columns are not read. Rows are dropped if the id is
null or the vector is null, all zeros or has a null or non-finite component. Shorter vectors are zero-padded.
Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.arrays import (
    sizes_to_offsets,
    list_array,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    struct_array,
)
from trendlens.llm.centroids import CentroidGraph, fit_balanced_centroids
from trendlens.llm.corpus import broadcast, lot, stored
from trendlens.operators.joins import look_up
from trendlens.operators.ranking import top_k
from trendlens.sources.files import create_text, read_text

_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_HITS_SCHEMA = (
    "query_id long, segment long, hits array<struct<cost: double, vec_id: long>>"
)
_ROWS_PER_BATCH = 256
_PLACEMENT_WIDTH = 16
_SAMPLES_PER_LIST = 8
# Minimum number of lists to scan. For a query very close to a centroid, the ratio would prune all other lists.
_MIN_LISTS = 8


@dataclass(frozen=True)
class IndexSettings:
    """Index build parameters.

    Centroids are fitted on a sample of at most ``sample_values`` vector components, which also bounds
    the graph size. ``list_size`` is the target number of primary vectors per list; lists grow larger if the
    sample supports too few of them. A vector is stored in up to ``replicas`` lists, whose centroids are at most
    ``boundary_ratio`` times as far as the nearest. A task scans ``segment_size`` postings at a time:
    short lists share a segment, and long lists are split across several.
    """

    list_size: int = 48
    replicas: int = 4
    boundary_ratio: float = 1.1
    segment_size: int = 4096
    sample_values: int = 1 << 22


@dataclass(frozen=True)
class PruningSettings:
    """Query-time pruning: of the ``width`` nearest lists, scan those within ``ratio`` times the smallest distance."""

    width: int
    ratio: float


class _Router:
    """Routes vectors and queries to posting lists. Broadcast to every task.

    Vectors are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate. This
    reduces maximum inner product search to nearest neighbour search on the normalised query.
    """

    def __init__(
        self, centroids: np.ndarray, largest_norm: float, settings: IndexSettings
    ):
        self.dimensions = centroids.shape[1] - 1
        self.largest_norm = largest_norm
        self._settings = settings
        self.graph = CentroidGraph(centroids)

    def place(self, vectors: np.ndarray) -> pa.ListArray:
        """Assign each vector to its nearest list and to nearby lists not occluded by one already selected."""
        points = _lift_to_unit_sphere(vectors, self.largest_norm)
        list_ids, distances = self.graph.search(points, _PLACEMENT_WIDTH)
        centroids = self.graph.centroids[list_ids]
        is_selected = distances <= self._settings.boundary_ratio * distances[:, :1]
        deltas = centroids - points[:, None]
        dot_products = deltas @ deltas.transpose(0, 2, 1)
        for rank in range(1, list_ids.shape[1]):
            is_occluded = dot_products[:, rank, :rank] > distances[:, :rank] ** 2
            is_selected[:, rank] &= ~(is_occluded & is_selected[:, :rank]).any(axis=1)
        is_selected &= np.cumsum(is_selected, axis=1) <= self._settings.replicas
        return list_array(
            sizes_to_offsets(is_selected.sum(axis=1)), list_ids[is_selected]
        )

    def nearest_lists(
        self, queries: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest lists and the ratio of each distance to the smallest."""
        directions = queries / np.abs(queries).max(
            axis=1, keepdims=True, initial=np.finfo(float).tiny
        )
        directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1)
        list_ids, distances = self.graph.search(
            np.pad(directions, ((0, 0), (0, 1))), width
        )
        return list_ids, (distances + 1e-6) / (distances[:, :1] + 1e-6)


def _lift_to_unit_sphere(vectors: np.ndarray, largest_norm: float) -> np.ndarray:
    scaled = vectors / largest_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


class _Segments:
    """Segment layout: each list's first segment, number of segments and number of primary (non-replica) vectors."""

    def __init__(self, sizes: np.ndarray, own_sizes: np.ndarray, segment_size: int):
        self.sizes = sizes
        self.own_sizes = own_sizes
        self.spread = np.maximum(-(-sizes // segment_size), 1)
        self.first = sizes_to_offsets(sizes)[:-1] // segment_size


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``vectors`` with their assigned ``lists``, plus the bounded-size broadcast router and layout."""

    vectors: DataFrame
    settings: IndexSettings
    size: int = 0
    router: Broadcast | None = None
    segments: Broadcast | None = None

    @classmethod
    def build(
        cls, df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Build an index over all valid rows."""
        vectors = _clean_vectors(df)
        spark = df.sparkSession
        norm = F.aggregate(
            "embedding", F.lit(0.0), lambda acc, value: F.hypot(acc, value)
        )
        n_vectors, dimensions, largest_norm = vectors.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(norm)
        ).first()
        if not n_vectors:
            return cls(vectors, settings)
        sample = _sample_vectors(
            vectors, n_vectors, max(1, settings.sample_values // dimensions)
        )
        n_lists = min(
            math.ceil(n_vectors / settings.list_size),
            math.ceil(sample.num_rows / _SAMPLES_PER_LIST),
        )
        centroids = fit_balanced_centroids(
            _lift_to_unit_sphere(
                _to_matrix(sample["embedding"], dimensions), largest_norm
            ),
            n_lists,
        )
        router = broadcast(spark, _Router(centroids, largest_norm, settings))

        @F.arrow_udf("array<long>")
        def posting_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                router.value.place(_to_matrix(batch, dimensions))
                for batch in _split_batches(batches)
            )

        vectors = stored(vectors.withColumn("lists", posting_lists("embedding")))
        postings = vectors.select(F.posexplode("lists").alias("replica", "list"))
        counts = np.zeros((n_lists, 2), np.int64)
        for list_id, *sizes in (
            postings.groupBy("list")
            .agg(F.count("*"), F.count_if(F.col("replica") == 0))
            .collect()
        ):
            counts[list_id] = sizes
        segments = broadcast(spark, _Segments(*counts.T, settings.segment_size))
        return cls(vectors, settings, n_vectors, router, segments)

    def save(self, index_dir: str) -> None:
        """Write the index to a new directory. Metadata is written last, so a partial index can't be loaded."""
        self.vectors.write.parquet(f"{index_dir}/vectors")
        metadata = {"settings": asdict(self.settings), "size": self.size}
        if self.size:
            router = self.router.value
            segments = self.segments.value
            metadata |= {
                "centroids": router.graph.centroids.tolist(),
                "largest_norm": router.largest_norm,
                "list_sizes": [segments.sizes.tolist(), segments.own_sizes.tolist()],
            }
        create_text(
            self.vectors.sparkSession, f"{index_dir}/index.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> "VectorIndex":
        """Load an index previously saved to ``index_dir``."""
        metadata = json.loads(read_text(spark, f"{index_dir}/index.json"))
        vectors = spark.read.parquet(f"{index_dir}/vectors")
        settings = IndexSettings(**metadata["settings"])
        if not metadata["size"]:
            return cls(vectors, settings)
        router = _Router(
            np.array(metadata["centroids"]), metadata["largest_norm"], settings
        )
        segments = _Segments(*np.array(metadata["list_sizes"]), settings.segment_size)
        return cls(
            vectors,
            settings,
            metadata["size"],
            broadcast(spark, router),
            broadcast(spark, segments),
        )

    def pruning_for(
        self, recall: float, k: int, n_trials: int = 256
    ) -> PruningSettings:
        """Return the most aggressive pruning that achieves the target ``recall`` at ``k`` on sampled vectors.

        Ground truth for the ``n_trials`` sampled queries comes from one brute-force scan of all vectors.
        """
        if self.size < 2:
            return PruningSettings(1, 1.0)
        router = self.router.value
        sample = _sample_vectors(self.vectors, self.size, n_trials)
        queries = _to_matrix(sample["embedding"], router.dimensions)
        scan = partial(_exact_scan, sample["vec_id"].to_numpy(), queries, k)
        ground_truth = self.vectors.mapInArrow(
            scan, "trial long, vec_id long, cost double, lists array<long>"
        )
        ground_truth = (
            top_k(ground_truth, ["trial"], ["cost", "vec_id"], k)
            .select("trial", "lists")
            .collect()
        )

        n_lists = len(router.graph.centroids)
        width = _PLACEMENT_WIDTH
        while True:
            list_ids, ratios = router.nearest_lists(queries, width)
            ratio_matrix = np.full((len(queries), n_lists), np.inf)
            np.put_along_axis(ratio_matrix, list_ids, ratios, axis=1)
            min_ratios = np.array(
                [
                    ratio_matrix[trial, list_ids].min()
                    for trial, list_ids in ground_truth
                ]
                or [1.0]
            )
            # The width may use up to half of the error budget (1 - recall), and the ratio uses the rest.
            if np.isfinite(min_ratios).mean() >= (1 + recall) / 2 or width >= n_lists:
                return PruningSettings(
                    width,
                    float(np.sort(min_ratios)[math.ceil(recall * len(min_ratios)) - 1]),
                )
            width *= 2

    def search(self, queries: DataFrame, k: int, pruning: PruningSettings) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours, excluding the vector with the query's id.

        Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact inner product
        in double precision). Ties go to the smaller id. Pruning always keeps enough lists for ``k`` results.
        """
        if not self.size:
            return queries.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
        route_queries = partial(_build_probes, self.router, self.segments, pruning, k)
        probes = stored(
            _clean_vectors(queries).mapInArrow(
                route_queries,
                "segment long, vec_id long, embedding array<double>, lists array<long>",
            )
        )
        postings = self.vectors.withColumn("lot", lot("vec_id")).mapInArrow(
            partial(_build_postings, self.segments),
            f"segment long, list long, {self.vectors.drop('lists').schema.toDDL()}",
        )
        # Salt hot segments to limit skew: split their queries into blocks and replicate the postings per block.
        block_counts = probes.groupBy("segment").agg(
            F.ceil(F.count("*") / self.settings.segment_size).alias("blocks")
        )
        probes = look_up(probes, block_counts, ["segment"]).withColumn(
            "block", F.pmod(F.hash("vec_id"), F.col("blocks"))
        )
        postings = look_up(postings, block_counts, ["segment"])
        postings = postings.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        postings, probes = (
            df.drop("blocks").groupBy("segment", "block") for df in (postings, probes)
        )
        hits = postings.cogroup(probes).applyInArrow(
            partial(_scan_lists, self.router.value.dimensions, k), _HITS_SCHEMA
        )

        def merge_top_k(hits_col: str) -> Column:
            # A vector appears at most once per replica, so the top k * replicas hits include the top k distinct ones.
            merged = F.slice(
                F.sort_array(F.flatten(F.collect_list(hits_col))),
                1,
                k * self.settings.replicas,
            )
            return F.slice(F.array_distinct(merged), 1, k).alias(hits_col)

        hits = hits.groupBy("query_id", F.shiftright("segment", 8)).agg(
            merge_top_k("hits")
        )
        hits = (
            hits.groupBy("query_id")
            .agg(merge_top_k("hits"))
            .select("query_id", F.posexplode("hits"))
        )
        return hits.selectExpr(
            "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.cost AS score"
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = 0.97,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Index ``vectors``, tune pruning to the target ``recall``, and search the index for ``queries``."""
    index = VectorIndex.build(vectors, settings)
    return index.search(queries, k, index.pruning_for(recall, k))


def _clean_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id. Only rows with duplicate ids have their vectors aggregated."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = df.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull()
    )
    duplicate_ids = stored(
        df.groupBy("vec_id").count().where("count > 1").drop("count")
    )
    vectors = df.where(is_finite & F.exists("embedding", lambda value: value != 0))
    if duplicate_ids.isEmpty():
        return vectors
    deduplicated = (
        vectors.join(duplicate_ids, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.min("embedding"))
    )
    return vectors.join(duplicate_ids, "vec_id", "left_anti").union(deduplicated)


def _sample_vectors(vectors: DataFrame, n_vectors: int, sample_size: int) -> pa.Table:
    sampled = vectors.where(lot("vec_id") < (1.1 * sample_size + 64) / n_vectors)
    return sampled.orderBy(lot("vec_id")).limit(sample_size).toArrow()


def _split_batches(batches: Iterator, batch_size: int = _ROWS_PER_BATCH) -> Iterator:
    return (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, sizes = _flatten_lists(vectors)
    matrix = np.zeros((len(sizes), max(dimensions, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimensions]


def _select_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and costs (negated scores) of each query's top ``k`` finite ``scores``.

    Matrix multiplication may round differently for identical vectors. Candidate scores are therefore
    recomputed in component order, so that identical vectors tie exactly.
    """
    # The k-th largest chunk maximum is a tight lower bound on the k-th score, and much cheaper than a full selection.
    maxima = np.maximum.reduceat(
        scores, np.arange(0, len(ids), max(1, len(ids) // (8 * k))), axis=1
    )
    lower_bound = np.sort(maxima, axis=1)[:, -min(k, maxima.shape[1])]
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    is_candidate = (
        scores >= np.maximum(lower_bound - tolerance, np.finfo(float).min)[:, None]
    )
    rows, columns = np.divmod(np.flatnonzero(is_candidate), len(ids))
    costs = np.zeros(len(rows))
    for query_components, vector_components in zip(queries.T.copy(), vectors.T.copy()):
        costs -= query_components.take(rows) * vector_components.take(columns)
    order = np.lexsort((ids[columns], costs, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[order], columns[order], costs[order]


def _exact_scan(
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, 16 * _ROWS_PER_BATCH):
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch["embedding"], queries.shape[1])
        scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
        query_indices, rows, costs = _select_top_k(queries, vectors, ids, scores, k)
        hits = {
            "trial": query_indices,
            "vec_id": ids[rows],
            "cost": costs,
            "lists": batch["lists"].take(rows),
        }
        yield pa.record_batch(hits)


def _build_postings(
    segments: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per vector and assigned posting list."""
    for batch in batches:
        list_ids, replica_counts = _flatten_lists(batch["lists"])
        rows = batch.take(offsets_to_parent_indices(sizes_to_offsets(replica_counts)))
        segment_offsets = (
            rows["lot"].to_numpy() * segments.value.spread[list_ids]
        ).astype(np.int64)
        assignments = {
            "segment": segments.value.first[list_ids] + segment_offsets,
            "list": list_ids,
        }
        yield pa.record_batch(
            {**assignments, "vec_id": rows["vec_id"], "embedding": rows["embedding"]}
        )


def _build_probes(
    router: Broadcast,
    segments: Broadcast,
    pruning: PruningSettings,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed segment, with the lists to scan in that segment."""
    layout = segments.value
    # Any set of this many lists contains more than k primary vectors in total.
    min_width = int(np.searchsorted(np.cumsum(np.sort(layout.own_sizes)), k + 1)) + 1
    for batch in _split_batches(batches):
        queries = _to_matrix(batch["embedding"], router.value.dimensions)
        list_ids, ratios = router.value.nearest_lists(
            queries, max(pruning.width, min_width)
        )
        preceding_counts = (
            np.cumsum(layout.own_sizes[list_ids], axis=1) - layout.own_sizes[list_ids]
        )
        is_scanned = (ratios <= pruning.ratio) | (preceding_counts <= k)
        is_scanned[:, :_MIN_LISTS] = True
        rows, ranks = np.nonzero(is_scanned)
        list_ids = list_ids[rows, ranks]
        n_segments = layout.spread[list_ids]
        rows, list_ids, segment_ids = (
            np.repeat(rows, n_segments),
            np.repeat(list_ids, n_segments),
            concat_ranges(layout.first[list_ids], n_segments),
        )
        order = np.lexsort((segment_ids, rows))
        starts = find_run_starts(rows[order], segment_ids[order])
        probe_queries = batch.take(rows[order[starts]])
        yield pa.record_batch(
            {
                "segment": segment_ids[order[starts]],
                "vec_id": probe_queries["vec_id"],
                "embedding": probe_queries["embedding"].cast(pa.list_(pa.float64())),
                "lists": list_array(np.append(starts, len(order)), list_ids[order]),
            }
        )


def _scan_lists(
    dimensions: int, k: int, postings: pa.Table, probes: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` hits from the lists it probes in one segment."""
    if not postings.num_rows or not probes.num_rows:
        return pa.table({})
    ids, first_indices, columns = np.unique(
        postings["vec_id"].to_numpy(), return_index=True, return_inverse=True
    )
    vectors = _to_matrix(postings["embedding"].take(first_indices), dimensions)
    posting_list_ids = postings["list"].to_numpy()
    columns_by_list = {
        list_id: columns[posting_list_ids == list_id]
        for list_id in np.unique(posting_list_ids)
    }
    results = []
    for batch in _split_batches([probes]):
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_matrix(batch["embedding"], dimensions)
        probe_list_ids, counts = _flatten_lists(batch["lists"])
        query_indices = offsets_to_parent_indices(sizes_to_offsets(counts))
        scores = np.full((len(queries), len(ids)), -np.inf)
        for list_id, list_columns in columns_by_list.items():
            query_rows = query_indices[probe_list_ids == list_id]
            scores[query_rows[:, None], list_columns] = (
                queries[query_rows] @ vectors[list_columns].T
            )
        scores[query_ids[:, None] == ids] = -np.inf
        rows, hit_columns, costs = _select_top_k(queries, vectors, ids, scores, k)
        offsets = np.searchsorted(rows, np.arange(len(queries) + 1))
        hits = list_array(offsets, struct_array(cost=costs, vec_id=ids[hit_columns]))
        results.append(
            pa.table({"query_id": query_ids, "segment": batch["segment"], "hits": hits})
        )
    return pa.concat_tables(results)
