"""Learn a vector space partitioning from the nearest-neighbour graph of a bounded sample.

This follows Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor
Search" (2020): the graph is split into balanced partitions, and a classifier is trained to assign
any vector to one of them. A bounded sample supports only a limited number of partitions, so each
of these *regions* is subdivided by its own classifier into a number of cells based on its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from kithnet.llm import arrays
from kithnet.llm.shards import ShardedTable

MAX_IMBALANCE = 0.1

# Uniform smoothing weight, needed because a region's classifier is trained only on its own vectors.
_DOUBT = 0.1

_REFINEMENT_ITERATIONS = 24
_TRAINING_STEPS = 400
_BATCH = 512
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps vectors to cells."""

    radius: float
    weights: np.ndarray
    biases: np.ndarray

    @property
    def cells(self) -> int:
        return len(self.biases)

    def home_cells(self, vectors: np.ndarray) -> np.ndarray:
        return (
            _augment_for_mips(vectors, self.radius) @ self.weights + self.biases
        ).argmax(1)

    def log_probabilities(self, queries: np.ndarray) -> np.ndarray:
        """Return the log probability that each cell contains each query's neighbours."""
        logits = _normalize(queries) @ self.weights[:-1] + self.biases
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def to_rows(self) -> np.ndarray:
        """Serialize the router as one ``(radius, bias, *weights)`` row per cell."""
        return np.column_stack(
            [np.full(self.cells, self.radius), self.biases, self.weights.T]
        )

    @classmethod
    def from_rows(cls, rows: np.ndarray) -> Router:
        return cls(rows[0, 0], rows[:, 2:].T, rows[:, 1])


@dataclass(frozen=True)
class TwoLevelRouter:
    """A top-level ``regions`` router, plus per-region routers stored under :func:`cell_keys`.

    Region ``r`` contains the cells ``bounds[r]:bounds[r + 1]``.
    """

    regions: Router
    bounds: np.ndarray
    rows: ShardedTable

    @property
    def cells(self) -> int:
        return int(self.bounds[-1])

    @property
    def dimensions(self) -> int:
        return len(self.regions.weights) - 1

    def home_cells(self, vectors: np.ndarray, region_ids: np.ndarray) -> np.ndarray:
        cell_ids = self.bounds[region_ids]
        for region in self._inner.keys() & set(region_ids.tolist()):
            cell_ids[region_ids == region] += self._inner[region].home_cells(
                vectors[region_ids == region]
            )
        return cell_ids

    def ranked_cells(self, queries: np.ndarray) -> np.ndarray:
        """Rank all cells for each query by descending probability of containing its neighbours."""
        scores = np.repeat(
            self.regions.log_probabilities(queries), np.diff(self.bounds), axis=1
        )
        for region, router in self._inner.items():
            cell_probs = (1 - _DOUBT) * np.exp(
                router.log_probabilities(queries)
            ) + _DOUBT / router.cells
            scores[:, self.bounds[region] : self.bounds[region + 1]] += np.log(
                cell_probs
            )
        return np.argsort(-scores, axis=1, kind="stable")

    def __reduce__(self):
        return TwoLevelRouter, (self.regions, self.bounds, self.rows)

    @cached_property
    def _inner(self) -> dict[int, Router]:
        return {
            region: Router.from_rows(self.rows.get(cell_keys(region, num_cells)))
            for region, num_cells in enumerate(np.diff(self.bounds).tolist())
            if num_cells > 1
        }


def cell_keys(region: int, num_cells: int) -> np.ndarray:
    return arrays.mix64(np.arange(num_cells, dtype=np.uint64) + (region << 32))


def balanced_partition(
    points: np.ndarray, neighbours: np.ndarray, num_parts: int
) -> np.ndarray:
    """Assign each node to a partition, keeping the edge cut small.

    No partition exceeds the mean size by more than ``MAX_IMBALANCE``. Recursive bisection gives a
    balanced initial assignment. Nodes then move to the partition containing most of their
    neighbours, highest gain first, while that partition has capacity.
    """
    num_nodes = len(points)
    rng = np.random.default_rng(0)
    part_ids = np.empty(num_nodes, np.int64)
    for part_id, members in enumerate(
        _bisect_recursively(points, np.arange(num_nodes), num_parts)
    ):
        part_ids[members] = part_id
    knn_src = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    src = np.append(knn_src, neighbours)
    dst = np.append(neighbours, knn_src)
    capacity = int(np.ceil((1 + MAX_IMBALANCE) * num_nodes / num_parts))

    for _ in range(_REFINEMENT_ITERATIONS):
        candidates, edge_counts = np.unique(
            src * num_parts + part_ids[dst], return_counts=True
        )
        nodes, targets = np.divmod(candidates, num_parts)
        gains = (
            edge_counts
            - np.bincount(src[part_ids[src] == part_ids[dst]], minlength=num_nodes)[
                nodes
            ]
        )
        free_slots = capacity - np.bincount(part_ids, minlength=num_parts)
        # Only half the nodes may move per iteration, or neighbours would keep swapping partitions.
        moves = np.flatnonzero(
            (gains > 0)
            & (free_slots[targets] > 0)
            & (rng.random(num_nodes) < 0.5)[nodes]
        )
        moves = moves[np.argsort(-gains[moves], kind="stable")]
        moves = moves[arrays.factorize(nodes[moves])[1]]
        moves = moves[np.argsort(targets[moves], kind="stable")]
        rank_in_target = np.arange(len(moves)) - np.searchsorted(
            targets[moves], targets[moves]
        )
        moves = moves[rank_in_target < free_slots[targets[moves]]]
        part_ids[nodes[moves]] = targets[moves]
    return part_ids


def fit_router(sample: np.ndarray, neighbours: np.ndarray, num_cells: int) -> Router:
    """Partition the sample's graph and fit a router to each vector's and its neighbours' cells."""
    radius = float(np.quantile(_norms(sample), 0.99))
    points = _augment_for_mips(sample, radius)
    part_ids = balanced_partition(points, neighbours, num_cells)
    labels = np.column_stack([part_ids, part_ids[neighbours]])

    mean = points.mean(0)
    scale = max(np.sqrt(np.mean((points - mean) ** 2)), 1e-9)
    inputs = np.column_stack([(points - mean) / scale, np.ones(len(points))])
    coefficients = _fit_softmax(inputs.astype(np.float32), labels, num_cells).astype(
        np.float64
    )
    weights = coefficients[:-1] / scale
    return Router(radius, weights, coefficients[-1] - mean @ weights)


def _fit_softmax(
    inputs: np.ndarray, labels: np.ndarray, num_classes: int
) -> np.ndarray:
    """Minimise cross-entropy with Adam. Each row's target is the mean of its one-hot ``labels``."""
    rng = np.random.default_rng(0)
    weights, moment1, moment2 = np.zeros((3, inputs.shape[1], num_classes), np.float32)
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(inputs), size=_BATCH)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(1, keepdims=True))
        errors /= errors.sum(1, keepdims=True)
        for class_ids in labels[batch].T:
            errors[np.arange(_BATCH), class_ids] -= 1 / labels.shape[1]
        grad = inputs[batch].T @ errors / _BATCH
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        lr = _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1))
        weights -= (
            lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
    return weights


def _bisect_recursively(
    points: np.ndarray, members: np.ndarray, num_parts: int
) -> list[np.ndarray]:
    """Recursively split ``members`` into equal-sized parts along the first principal component."""
    if num_parts == 1:
        return [members]
    centred = points[members] - points[members].mean(0)
    direction = centred[0]
    for _ in range(10):
        direction = centred.T @ (centred @ direction)
        direction /= max(np.linalg.norm(direction), 1e-300)
    sorted_members = members[np.argsort(centred @ direction, kind="stable")]
    left_parts = num_parts // 2
    left, right = np.split(sorted_members, [len(members) * left_parts // num_parts])
    return _bisect_recursively(points, left, left_parts) + _bisect_recursively(
        points, right, num_parts - left_parts
    )


def _augment_for_mips(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map to unit vectors with one extra dimension, reducing MIPS to nearest-neighbour search."""
    scaled_norms = np.minimum(_norms(vectors) / radius, 1)[:, None]
    return np.column_stack(
        [_normalize(vectors) * scaled_norms, np.sqrt(1 - scaled_norms**2)]
    )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
