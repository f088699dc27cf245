import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import with_conflicting_columns
from trendlens.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from trendlens.llm.vector_index import (
    IndexSettings,
    PruningSettings,
    VectorIndex,
    find_nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count: int) -> np.ndarray:
    """Generate vectors of varying magnitude around 40 cluster centres."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=count)] + rng.normal(
        0, 0.4, (count, 24)
    )
    return vectors * rng.uniform(0.7, 1.3, (count, 1))


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    points = make_clustered_vectors(6000)
    centroids = fit_balanced_centroids(points, 200)
    assignments = squared_distances(points, centroids).argmin(axis=1)
    assert np.bincount(assignments).max() <= 3 * 30
    assert (
        CentroidGraph(centroids).search(points, 16)[0][:, 0] == assignments
    ).mean() > 0.97


def test_pruned_search_maintains_recall_when_a_third_of_vectors_are_identical(spark):
    vectors = make_clustered_vectors(6000)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = VectorIndex.build(
        vectors_df, IndexSettings(segment_size=128, sample_values=24 * 3000)
    )
    pruning = index.pruning_for(recall=0.97, k=10)
    assert (
        index.vectors.count() == 6000
        and 1.2 < index.vectors.agg(F.avg(F.size("lists"))).first()[0] <= 4
    )
    assert pruning.width < len(index.router.value.graph.centroids) / 2

    neighbours = sorted(
        index.search(vectors_df.where("vec_id % 10 = 0"), 10, pruning).collect()
    )
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 6000, 10) for rank in range(1, 11)
    ]
    scores = np.array([(vectors * query).sum(axis=1) for query in vectors[::10]])
    scores[np.arange(600), np.arange(0, 6000, 10)] = -np.inf
    ground_truth = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id // 10] for row in neighbours])
        >= 0.93
    )
    assert [row.score for row in neighbours] == pytest.approx(
        [scores[row.query_id // 10, row.vec_id] for row in neighbours]
    )
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (2, [3.0]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 4)],
        VECTORS_SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df, "lists", "segment", "score")
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id NOT BETWEEN 1 AND 3"), vectors_df, k=5
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(vectors_df, vectors_df, k=3)
    assert neighbours_df.collect() == [] and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_deduplicates_vectors_by_id(spark):
    rows = [(vec_id, [1.0, float(vec_id)]) for vec_id in range(12)]
    vectors_df = spark.createDataFrame(
        [*rows * 9, (11, [2.0, 99.0]), (10, None)], VECTORS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 1"), vectors_df, k=5
    )
    assert sorted(neighbours_df.collect()) == [
        (1, rank, 12 - rank, 13.0 - rank) for rank in range(1, 6)
    ]


@pytest.mark.parametrize("count", [0, 900])
def test_save_and_load_preserves_search_results(spark, tmp_path, count):
    vectors_df = spark.createDataFrame(
        list(enumerate(make_clustered_vectors(count).tolist())), VECTORS_SCHEMA
    ).coalesce(2)
    built = VectorIndex.build(vectors_df, IndexSettings(list_size=16, segment_size=256))
    built.save(str(tmp_path))
    loaded = VectorIndex.load(spark, str(tmp_path))
    results = [
        sorted(index.search(vectors_df, 5, PruningSettings(8, 1.1)).collect())
        for index in (built, loaded)
    ]
    assert (
        results[0] == results[1]
        and len(results[1]) == 5 * count
        and loaded.settings == built.settings
    )
