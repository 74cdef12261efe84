"""Influence scores (PageRank) over friend lists, with a guaranteed error bound."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil, inf, log2, sqrt

import numpy as np
from pyspark.sql import DataFrame

from kithnet.operators.graph import entries
from kithnet.plans.blocks import (
    FROM_FRIENDS,
    KEPT,
    Block,
    Mail,
    Pack,
    in_blocks,
    records,
)
from kithnet.plans.skew import Hubs
from kithnet.plans.staging import IterationCheckpointer, materialize

_STEPS_PER_CHECK = 4

# Per-user state: the score, its residual, and the next score delta divided by the out-degree.
_STATE_DTYPE = [("score", "f8"), ("residual", "f8"), ("share", "f4")]


def influence_scores(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``(user_id, score)`` with mean 1, each score within ``tolerance`` of its true value.

    Edges are directed and self-loops are ignored. Redistributing the scores of dangling nodes
    only scales the solution, so it is skipped and accounted for by the final normalization.

    Momentum halves the iteration count when most edges are reciprocal. It is disabled as soon as
    convergence falls below the guaranteed rate of plain iteration, e.g. on long directed cycles.

    Only score deltas are sent, quantized to a few bits. Each score changes by exactly the delta
    sent, so quantization error stays in the residual, where later iterations and the convergence
    check account for it.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    edges = materialize(
        entries(links).filter("user_id <> friend_id").distinct(), "entries"
    )
    momentum = 2 / (1 + sqrt(1 - damping**2)) - 1
    checkpointer = IterationCheckpointer("influence")
    previous_error = inf
    with in_blocks(edges, Hubs(edges, "friend_id")) as blocks:
        packs = blocks.step(None, partial(_init_scores, damping=damping))
        for step in count(1):
            step_fn = partial(
                _update_scores, damping=damping, momentum=momentum, is_first=step == 1
            )
            packs = blocks.step(packs, step_fn)
            if step % _STEPS_PER_CHECK:
                continue
            packs, metrics = checkpointer.advance(
                packs,
                mean="ifnull(sum(figures[0]) / sum(figures[1]), 1)",
                low="ifnull(min(figures[2]), 0)",
                high="ifnull(max(figures[3]), 0)",
                error="sum(figures[4])",
            )
            # A uniform residual r would underestimate each score by the fraction r / (1 - d).
            if metrics["high"] - metrics["low"] <= tolerance * (
                1 - damping - metrics["high"]
            ):
                break
            if metrics["error"] > previous_error * damping**_STEPS_PER_CHECK:
                momentum = 0.0
            previous_error = metrics["error"]
        scores = materialize(
            blocks.rows(packs, _extract_scores, "user_id bigint, score double"),
            "scores",
        )
    return scores.selectExpr("user_id", f"score / {metrics['mean']}D AS score")


def _init_scores(block: Block, _: None, damping: float) -> Iterator[Pack]:
    """Initialize every score to 0 and send an initial delta of 1."""
    score = np.zeros(len(block.users))
    return _send_score_updates(
        block, score, score + 1 - damping, 1 / np.maximum(block.list_sizes, 1)
    )


def _update_scores(
    block: Block, mail: Mail, damping: float, momentum: float, is_first: bool
) -> Iterator[Pack]:
    """Apply the previous iteration's score deltas and send the next ones."""
    state = mail.read(KEPT, _STATE_DTYPE)
    out_degrees = np.maximum(block.list_sizes, 1)
    applied_delta = state["share"].astype(np.float64) * out_degrees
    incoming = block.sums(mail, mail.read(FROM_FRIENDS, np.float32))
    residual = state["residual"] - applied_delta + damping * incoming
    next_delta = residual + momentum * (
        residual if is_first else residual + applied_delta
    )
    # Keep quantization error small relative to 1 - d, the fraction of error removed per iteration.
    bits = ceil(log2(32 / (1 - damping)))
    mantissa, exponent = np.frexp(next_delta / out_degrees)
    contribution = np.ldexp(np.rint(mantissa * 2**bits), exponent - bits)
    return _send_score_updates(
        block, state["score"] + applied_delta, residual, contribution
    )


def _send_score_updates(
    block: Block, score: np.ndarray, residual: np.ndarray, contribution: np.ndarray
) -> Iterator[Pack]:
    contribution = contribution.astype(np.float32)
    metrics = (
        score.sum(),
        len(score),
        residual.min(),
        residual.max(),
        np.abs(residual).sum(),
    )
    yield block.keep(
        records(score=score, residual=residual, share=contribution), *metrics
    )
    yield from block.to_friends(contribution)
    yield from block.sums_to_hubs(contribution)


def _extract_scores(block: Block, mail: Mail) -> dict:
    return {
        "user_id": block.users,
        "score": mail.read(KEPT, _STATE_DTYPE)["score"].copy(),
    }
