"""Low-dimensional user embeddings in which friends have similar vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithnet.functions.hashes import rehashed, xxhash64
from kithnet.operators.graph import FriendGraph
from kithnet.plans.blocks import (
    FROM_FRIENDS,
    KEPT,
    Block,
    Mail,
    Pack,
    in_blocks,
    records,
)
from kithnet.plans.staging import materialize

_VECTOR_SCHEMA = "user_id bigint, friend_count bigint, vector array<float>"


def user_embeddings(
    graph: FriendGraph, dimensions: int = 32, num_steps: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``(user_id, friend_count, embedding)`` with L2-normalized embeddings.

    Vectors are initialized randomly. Each step replaces a user's vector with the normalized
    weighted sum of their own and their friends' vectors. This power iteration retains the
    graph's low-frequency components (as in Chen et al., "Fast and Accurate Network
    Embeddings via Very Sparse Random Projection", 2019). High-degree friends are down-weighted.
    Keep ``num_steps`` small, since over-smoothing collapses a connected component to one point.

    The initial vectors are derived from user ids, so the first step sends only ids and degrees.
    Later steps send float16 vectors, whose rounding error is far below the initialization noise.
    """
    graph, messages = graph.saved(), None
    vector_params = {"dimensions": dimensions, "seed": seed}
    with in_blocks(graph.edges, graph.hubs) as blocks:
        for step in range(num_steps):
            messages = blocks.step(
                messages, partial(_send_messages, step=step, **vector_params)
            )
        vectors = blocks.rows(
            messages,
            partial(_build_output_columns, step=num_steps, **vector_params),
            _VECTOR_SCHEMA,
        )
        vectors = materialize(vectors, "embeddings")
    normalize_sql = (
        "aggregate(vector, 0D, (squares, x) -> squares + double(x) * x,"
        " squares -> transform(vector, x -> x / sqrt(squares)))"
    )
    return vectors.selectExpr(
        "user_id", "friend_count", f"{normalize_sql} AS embedding"
    )


def _send_messages(
    block: Block, mail: Mail | None, step: int, dimensions: int, seed: int
) -> Iterator[Pack]:
    vectors = _scale_by_degree(
        _compute_vectors(block, mail, step, dimensions, seed), block.list_sizes
    )
    if step == 0:
        payload = records(id=block.users, friend_count=block.list_sizes)
    else:
        payload = vectors.astype(np.float16)
    yield block.keep(payload)
    yield from block.to_friends(payload)
    yield from block.sums_to_hubs(vectors)


def _build_output_columns(
    block: Block, mail: Mail | None, step: int, dimensions: int, seed: int
) -> dict:
    flat_values = (
        _compute_vectors(block, mail, step, dimensions, seed).astype(np.float32).ravel()
    )
    vectors = pa.ListArray.from_arrays(
        np.arange(0, len(flat_values) + 1, dimensions), flat_values
    )
    return {"user_id": block.users, "friend_count": block.list_sizes, "vector": vectors}


def _compute_vectors(
    block: Block, mail: Mail | None, step: int, dimensions: int, seed: int
) -> np.ndarray:
    """Return the unnormalized vectors of the block's users after ``step`` iterations."""

    def read_vectors(message_kind: str) -> np.ndarray:
        if step > 1:
            return mail.read(message_kind, (np.float16, (dimensions,)))
        senders = mail.read(message_kind, [("id", "i8"), ("friend_count", "i8")])
        return _scale_by_degree(
            _init_random_vectors(senders["id"], dimensions, seed),
            senders["friend_count"],
        )

    if mail is None:
        return _init_random_vectors(block.users, dimensions, seed)
    return read_vectors(KEPT) + block.sums(mail, read_vectors(FROM_FRIENDS))


def _init_random_vectors(ids: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    hashes = xxhash64(ids, seed)
    vectors = np.empty((len(ids), dimensions), np.float32, order="F")
    for dim in range(dimensions):
        vectors[:, dim] = rehashed(hashes, dim + 1) / 2.0**63
    return vectors


def _scale_by_degree(vectors: np.ndarray, friend_counts: np.ndarray) -> np.ndarray:
    """Scale each vector in place to an L2 norm of ``1 / sqrt(friend_count + 1)``."""
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors) * (friend_counts + 1))[
        :, None
    ]
    return vectors
