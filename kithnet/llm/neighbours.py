"""Approximate nearest neighbour search by inner product, over learned partitions.

A classifier assigns each vector to a cell (see :mod:`kithnet.llm.routing`). A query probes its most
probable cells, whose vectors are ranked exactly. The probe count is tuned against a brute-force
search, so the recall target holds regardless of how the vectors are distributed.

A vector is dropped if it is null, empty or all zeros, contains a null or non-finite component, or
has a null ``vec_id``. Rows are deduplicated by ``vec_id``, keeping the greatest vector. Shorter
vectors are zero-padded, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks
from kithnet.llm.routing import Router, TwoLevelRouter, cell_keys, fit_router
from kithnet.llm.shards import write_sharded
from kithnet.plans.ranking import top_rows_per_group
from kithnet.plans.staging import materialize, materialize_measured

_GRAPH_DEGREE = 10
_SAMPLE_PER_CELL = 16
_FIRST_PROBES = 4

# A task holds one block of a cell's vectors and one block of its queries, regardless of cell size.
# Blocks are also capped at twice the mean cell size.
_BLOCK_BYTES = 8 * 2**20
_SCORES_AT_ONCE = 2**20

_HITS = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors as ``(vec_id, embedding, cell)``, with the vector count of each cell."""

    router: TwoLevelRouter
    rows: DataFrame
    cell_sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.router.dimensions


def build_index(
    vectors: DataFrame, max_sample: int = 16_000, cells: int | None = None
) -> VectorIndex:
    """Build an index over ``(vec_id, embedding)`` rows with approximately ``cells`` cells.

    ``cells`` defaults to the square root of the vector count. The region router is trained on up
    to ``max_sample`` vectors, and each region's cell router is trained on an executor on up to
    ``max_sample`` of that region's vectors. Each region or cell needs 16 distinct sample vectors,
    so ``max_sample`` must be at least 16 times the square root of ``cells``, and input with few
    distinct vectors gets fewer cells.
    """
    valid_vectors, metrics = materialize_measured(
        _clean_vectors(vectors),
        "vectors",
        n="count(*)",
        dimensions="ifnull(max(size(embedding)), 1)",
    )
    dimensions = metrics["dimensions"]
    cells = cells or max(round(metrics["n"] ** 0.5), 1)
    if cells > (max_sample // _SAMPLE_PER_CELL) ** 2:
        raise ValueError(
            f"a max_sample of {max_sample} is too small to learn {cells} cells"
        )
    # Deduplicate the samples, since duplicates would fill each other's neighbour lists.
    sample = (
        valid_vectors.select("embedding")
        .distinct()
        .orderBy(F.xxhash64("embedding"), "embedding")
    )
    sample = _to_matrix(
        sample.limit(max_sample).toArrow()["embedding"].combine_chunks(), dimensions
    )
    region_router = _fit_cell_router(
        sample, cells, partial(_build_knn_graph, valid_vectors)
    )
    region_router_bc = vectors.sparkSession.sparkContext.broadcast(region_router)

    def assign_regions(column: pa.Array) -> tasks.Columns:
        return [region_router_bc.value.home_cells(_to_matrix(column, dimensions))]

    with_regions = materialize(
        tasks.add_computed_columns(
            valid_vectors, assign_regions, "region int", ["embedding"]
        ),
        "regions",
    )
    router = _partition_regions(
        with_regions, region_router, cells / max(metrics["n"], 1), max_sample
    )
    router_bc = vectors.sparkSession.sparkContext.broadcast(router)

    def assign_cells(column: pa.Array, region: pa.Array) -> tasks.Columns:
        return [
            router_bc.value.home_cells(
                _to_matrix(column, dimensions), region.to_numpy()
            )
        ]

    with_cells = tasks.add_computed_columns(
        with_regions, assign_cells, "cell int", ["embedding", "region"]
    )
    rows = materialize(with_cells.drop("region"), "index")
    return VectorIndex(router, rows, _count_by(rows, "cell", router.cells))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    probes: int | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    A query's own id is excluded. Scores are exact in double precision, ties go to the smaller id,
    and a query returns fewer than ``k`` rows only if the index has too few vectors. ``probes``
    defaults to the smallest number of cells that achieves ``recall``. The result is empty if
    there are no valid vectors or queries.
    """
    queries = materialize(_clean_vectors(queries), "queries")
    probes = probes or tune_probe_count(index, queries, k, recall)
    router_bc = queries.sparkSession.sparkContext.broadcast(index.router)
    route = partial(_route_queries, sizes=index.cell_sizes, k=k, probes=probes)
    routed = tasks.add_computed_columns(
        queries,
        lambda column: route(router_bc.value, column),
        "first array<int>, later array<int>",
        ["embedding"],
    )
    routed = materialize(routed, "routes")

    # The lowest top-k score from the initial cells is a lower bound for pruning the remaining hits.
    query_cells = routed.selectExpr(
        "vec_id", "embedding", "double('-inf') floor", "explode(first) cell"
    )
    initial_hits = materialize(
        _top_k_per_query(_probe_cells(index, query_cells, k), k).drop("place"), "hits"
    )
    min_scores = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.min("score").alias("floor")
    )
    query_cells = materialize(routed.join(min_scores, "vec_id"), "routes").selectExpr(
        "vec_id", "embedding", "floor", "explode(later) AS cell"
    )
    top_hits = _top_k_per_query(
        initial_hits.union(_probe_cells(index, query_cells, k)), k
    )
    return top_hits.selectExpr("query_id", "place AS rank", "vec_id", "score")


def tune_probe_count(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    max_queries: int = 256,
) -> int:
    """Return the smallest probe count that achieves ``recall`` with a two-standard-error margin.

    Recall is measured on up to ``max_queries`` sampled queries, against ground truth from a single
    brute-force scan of the index.
    """
    sample = (
        _clean_vectors(queries)
        .orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(max_queries)
        .toArrow()
    )
    if not sample.num_rows:
        return 1
    sample = sample.sort_by("vec_id")
    dimensions = index.dimensions
    ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample["embedding"].combine_chunks(), dimensions)
    queries_bc = queries.sparkSession.sparkContext.broadcast((ids, query_vectors))

    def scan_chunk(chunk: pa.RecordBatch) -> tasks.Columns:
        vectors = _to_matrix(chunk["embedding"], dimensions)
        query_idx, row_idx, scores = _find_nearest_neighbours(
            *queries_bc.value, chunk["vec_id"].to_numpy(), vectors, k
        )
        return (
            query_idx,
            chunk["vec_id"].take(row_idx),
            scores,
            chunk["cell"].take(row_idx),
        )

    hits = tasks.map_chunks(
        index.rows, scan_chunk, f"{_HITS}, cell int", sized_by="embedding"
    )
    ground_truth = _top_k_per_query(hits, k).toArrow()
    if not ground_truth.num_rows:
        return 1
    query_idx = ground_truth["query_id"].to_numpy()
    cell = ground_truth["cell"].to_numpy()
    probe_rank = np.argsort(index.router.ranked_cells(query_vectors), axis=1)[
        query_idx, cell
    ]
    hit_counts = np.zeros((len(ids), index.router.cells))
    np.add.at(hit_counts, (query_idx, probe_rank), 1)
    hit_counts = hit_counts[hit_counts.any(1)].cumsum(1)
    recalls = hit_counts / hit_counts[:, -1:]
    recall_lower_bound = recalls.mean(0) - 2 * recalls.std(0) / np.sqrt(len(recalls))
    return int(np.argmax(recall_lower_bound >= min(recall, 1))) + 1


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return (
        vectors.filter(
            f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _fit_cell_router(
    sample: np.ndarray,
    target_cells: int,
    build_graph: Callable[[np.ndarray], np.ndarray],
) -> Router:
    if (cells := min(target_cells, len(sample) // _SAMPLE_PER_CELL)) > 1:
        return fit_router(sample, build_graph(sample), cells)
    return Router(1.0, np.zeros((sample.shape[1] + 1, 1)), np.zeros(1))


def _partition_regions(
    vectors: DataFrame, region_router: Router, cells_per_vector: float, max_sample: int
) -> TwoLevelRouter:
    """Fit and store cell routers on the executors for regions large enough for two or more cells."""
    dimensions = len(region_router.weights) - 1
    target_cells = np.rint(
        _count_by(vectors, "region", region_router.cells) * cells_per_vector
    ).astype(int)
    large_regions = vectors.filter(F.lit(target_cells)[F.col("region")] > 1).select(
        "region", "embedding"
    )
    large_regions = materialize(large_regions.distinct(), "large")
    fractions = max_sample / np.maximum(
        _count_by(large_regions, "region", region_router.cells), 1
    )
    sampled = large_regions.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("embedding"), 11) / 2**53
    )
    sampled = sampled.filter(F.col("draw") < F.lit(fractions)[F.col("region")])

    def fit_region(group: pa.RecordBatch) -> tasks.Columns:
        region = group["region"][0].as_py()
        sample = _to_matrix(group.sort_by("draw")["embedding"][:max_sample], dimensions)
        rows = _fit_cell_router(
            sample, target_cells[region], _build_local_knn_graph
        ).to_rows()
        return (
            np.full(len(rows), region),
            cell_keys(region, len(rows)).view(np.int64),
            list(rows),
        )

    router_rows = tasks.map_groups(
        sampled, "region", fit_region, "region int, key bigint, row array<double>"
    )
    router_rows = materialize(router_rows, "routers")
    cells = _count_by(router_rows, "region", region_router.cells)
    shards = write_sharded(
        router_rows.drop("region"), int(cells.sum()), region_router.to_rows().shape[1]
    )
    return TwoLevelRouter(
        region_router, arrays.lengths_to_bounds(np.maximum(cells, 1)), shards
    )


def _build_local_knn_graph(sample: np.ndarray) -> np.ndarray:
    all_ids = np.arange(len(sample))
    return _find_nearest_neighbours(all_ids, sample, all_ids, sample, _GRAPH_DEGREE)[
        1
    ].reshape(len(sample), -1)


def _build_knn_graph(vectors: DataFrame, sample: np.ndarray) -> np.ndarray:
    """Return one row of nearest neighbour indices per sample vector, excluding self-matches."""
    spark = vectors.sparkSession
    sample_bc = spark.sparkContext.broadcast(sample)

    def find_edges(batches):
        for batch in batches:
            batch_ids = batch["id"].to_numpy()
            all_ids = np.arange(len(sample_bc.value))
            node, neighbour, _ = _find_nearest_neighbours(
                batch_ids,
                sample_bc.value[batch_ids],
                all_ids,
                sample_bc.value,
                _GRAPH_DEGREE,
            )
            yield batch_ids[node], neighbour

    edges = tasks.map_partitions(
        spark.range(len(sample)), find_edges, "node long, other long"
    ).toArrow()
    neighbours = edges.sort_by([("node", "ascending"), ("other", "ascending")])["other"]
    return neighbours.to_numpy().reshape(len(sample), _GRAPH_DEGREE)


def _route_queries(
    router: TwoLevelRouter, column: pa.Array, sizes: np.ndarray, k: int, probes: int
) -> tasks.Columns:
    """Return the initial and remaining cells to probe for each query.

    Together, the initial cells contain more than ``k`` vectors if the index has that many.
    """
    probe_rank = np.arange(router.cells)
    batch_size = 1 + _SCORES_AT_ONCE // router.cells
    blocks = []
    for start in range(0, len(column), batch_size):
        ranked = router.ranked_cells(
            _to_matrix(column[start : start + batch_size], router.dimensions)
        )
        n_preceding = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
        is_initial = (probe_rank < min(probes, _FIRST_PROBES)) | (n_preceding <= k)
        masks = is_initial, ~is_initial & (probe_rank < probes)
        blocks.append(
            [
                arrays.to_lists(ranked[mask], arrays.lengths_to_bounds(mask.sum(1)))
                for mask in masks
            ]
        )
    return [pa.concat_arrays(lists) for lists in zip(*blocks)]


def _probe_cells(index: VectorIndex, query_cells: DataFrame, k: int) -> DataFrame:
    """Find each query's top ``k`` hits in every vector block of the cells it is routed to."""
    dimensions = index.dimensions
    build_batch = tasks.batch_builder(_HITS)

    def count_blocks(sizes: np.ndarray) -> Column:
        rows_per_block = 1 + min(
            _BLOCK_BYTES // (8 * dimensions), int(2 * sizes.mean())
        )
        return F.lit(1 + sizes // rows_per_block)[F.col("cell")]

    def group_by_block_pair(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salted = df.withColumn(
            salt_column, F.pmod(F.xxhash64("vec_id"), block_counts[salt_column])
        )
        replicated = salted.withColumn(
            replica_column,
            F.explode(F.sequence(F.lit(0), block_counts[replica_column] - 1)),
        )
        return replicated.groupBy("cell", "row_block", "query_block")

    def rank_block(queries, rows):
        query_ids = queries["vec_id"].to_numpy()
        ids = rows["vec_id"].to_numpy()
        query_vectors, vectors = (
            _to_matrix(table["embedding"].combine_chunks(), dimensions)
            for table in (queries, rows)
        )
        min_scores = queries["floor"].to_numpy()
        query_idx, row_idx, scores = _find_nearest_neighbours(
            query_ids, query_vectors, ids, vectors, k, min_scores
        )
        return pa.table(build_batch([query_ids[query_idx], ids[row_idx], scores]))

    block_counts = {
        "row_block": count_blocks(index.cell_sizes),
        "query_block": count_blocks(_count_by(query_cells, "cell", index.router.cells)),
    }
    query_groups = group_by_block_pair(query_cells, "query_block", "row_block")
    return query_groups.cogroup(
        group_by_block_pair(index.rows, "row_block", "query_block")
    ).applyInArrow(rank_block, _HITS)


def _find_nearest_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    min_scores: np.ndarray | float = -np.inf,
) -> list[np.ndarray]:
    """Return query indices, row indices and scores of each query's top ``k`` hits.

    A matrix product selects candidates, pruning those below ``min_scores``. Its rounding depends
    on row position, so candidates are rescored component by component to ensure that identical
    vectors get identical scores.
    """
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    rows = _prune_duplicate_vectors(ids, vectors, k)
    ids = ids[rows]
    vectors = vectors[rows]
    min_scores = np.broadcast_to(min_scores, len(queries))
    tolerance = 1e-9 * np.abs(queries).sum(1) * np.abs(vectors).max(initial=0)
    batch_size = 1 + _SCORES_AT_ONCE // max(len(rows), 1)
    for start in range(0, len(queries), batch_size):
        block = slice(start, start + batch_size)
        approx_scores = queries[block] @ vectors.T
        threshold = min_scores[block]
        if len(rows) > k:
            threshold = np.maximum(
                threshold, np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
            )
        query_idx, row_idx = np.nonzero(
            ~(approx_scores < (threshold - tolerance[block])[:, None])
        )
        query_idx += start
        not_self = query_ids[query_idx] != ids[row_idx]
        query_idx = query_idx[not_self]
        row_idx = row_idx[not_self]
        scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(queries.T, vectors.T):
            scores += query_component[query_idx] * vector_component[row_idx]
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append((query_idx[top_k], rows[row_idx[top_k]], scores[top_k]))
    return [np.concatenate(column) for column in zip(*results)]


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return row indices that can reach a top ``k``: the ``k + 1`` smallest ids per distinct vector."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    return order[
        np.arange(len(ids)) - np.searchsorted(group_ids[order], group_ids[order]) <= k
    ]


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_rows_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)


def _count_by(df: DataFrame, column: str, values: int) -> np.ndarray:
    counts = dict(df.groupBy(column).count().collect())
    return np.array([counts.get(value, 0) for value in range(values)], np.int64)


def _to_matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dimensions``.

    Truncation is safe because components that no indexed vector has do not affect any score.
    """
    values, bounds = arrays.from_lists(column)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(column), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy(
        zero_copy_only=False
    )
    return np.ascontiguousarray(matrix[:, :dimensions])
