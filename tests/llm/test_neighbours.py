"""Test that the learned index meets its recall target, returns exact scores and breaks ties by ID."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from kithnet.llm import neighbours, queries, routing
from tests.llm.corpora import table


def make_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)
    return vectors_df.selectExpr("*", "'x' AS cell", "'x' AS score", "'x' AS floor")


def ranked(result_df) -> dict[int, list[tuple[int, float]]]:
    results = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        results[query_id].append((vec_id, score))
        assert rank == len(results[query_id])
    return results


def recall(results: dict, vectors: dict[int, list[float]], k: int) -> float:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id, nearest in results.items():
        scores = dict(
            zip(ids.tolist(), np.cumsum(matrix * vectors[query_id], axis=1)[:, -1])
        )
        del scores[query_id]
        assert len(nearest) == k and all(
            score == scores[vec_id] for vec_id, score in nearest
        )
        assert nearest == sorted(nearest, key=lambda hit: (-hit[1], hit[0]))
        exact_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += len(set(exact_top_k) & dict(nearest).keys())
    return hits / (k * len(results))


def clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(30, 16))[np.arange(count) % 30] + 0.3 * rng.normal(
        size=(count, 16)
    )


def test_partition_is_balanced_and_cuts_few_edges():
    points = clustered_vectors(900)
    knn_graph = np.argsort(((points[:, None] - points) ** 2).sum(2), axis=1)[:, 1:11]
    partition_ids = routing.balanced_partition(points, knn_graph, 10)
    assert np.bincount(partition_ids).max() <= np.ceil(90 * (1 + routing.MAX_IMBALANCE))
    assert np.mean(partition_ids[knn_graph] != partition_ids[:, None]) < 0.1


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    points = clustered_vectors(4000) * np.random.default_rng(1).uniform(
        0.5, 2, (4000, 1)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    index = neighbours.build_index(vectors_df, max_sample=2000)
    query_df = vectors_df.filter("vec_id % 7 = 0")
    assert index.cell_sizes.sum() == 4000
    assert (
        neighbours.tune_probe_count(index, query_df, 10, 0.95) <= index.router.cells / 3
    )
    assert recall(ranked(neighbours.search(index, query_df, k=10)), vectors, 10) >= 0.9


def test_two_level_index_supports_more_cells_than_single_sample(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(clustered_vectors(1200), 25, axis=0) + 0.03 * rng.normal(
        size=(30_000, 16)
    )
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    index = neighbours.build_index(vectors_df, max_sample=640, cells=1200)
    assert (
        index.router.regions.cells == 40 and np.count_nonzero(index.cell_sizes) > 1000
    )
    assert index.cell_sizes.sum() == 30_000
    query_df = vectors_df.filter("vec_id % 199 = 0")
    probes = neighbours.tune_probe_count(index, query_df, 10, 0.95)
    assert probes <= index.router.cells / 20
    assert (
        recall(
            ranked(neighbours.search(index, query_df, 10, probes=probes)), vectors, 10
        )
        >= 0.9
    )
    with pytest.raises(ValueError, match="too small"):
        neighbours.build_index(vectors_df, max_sample=500, cells=1200)


def test_cell_with_many_duplicates_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_BYTES", 8 * 16 * 40)
    points = clustered_vectors(600)
    points[::3] = 2 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    index = neighbours.build_index(vectors_df)
    results = ranked(
        neighbours.search(index, vectors_df.filter("vec_id % 5 = 0"), 5, probes=10**6)
    )
    assert [vec_id for vec_id, _ in results[15]] == [0, 3, 6, 9, 12]
    assert recall(results, vectors, 5) == 1


def test_invalid_vectors_are_ignored(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    results = ranked(neighbours.search(neighbours.build_index(vectors_df), vectors_df))
    assert results.keys() == {1, 2, 3, 4}
    assert results[1] == [(2, 2.0), (3, 2.0), (4, -1.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert (
        neighbours.search(neighbours.build_index(vectors_df), vectors_df).collect()
        == []
    )


def test_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {row["vec_id"]: row["embedding"] for row in table(data_dir, "embeddings")}
    results = ranked(queries.nearest_vectors(spark, data_dir))
    assert results.keys() == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert recall(results, vectors, 20) >= 0.95
