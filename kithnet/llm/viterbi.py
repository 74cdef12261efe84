"""Exact Viterbi decoding of character lattices under an n-gram spelling model, without pruning.

Each lattice position has a few candidate *symbols*, each with a channel cost. Unused slots have
infinite cost. A *state* is the model's n-gram context within the current word.

Short lattices are decoded in vectorized batches. Long lattices are split where all paths converge.
Segments that remain long, such as repeated or spaced-out letters, would need one vectorized step
per character. They are decoded block by block instead, with identical positions sharing
transition tables.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from math import inf

import numpy as np

from kithnet.llm import arrays

# Symbol 0 is a word boundary, 1 to 26 are a-z, and other letters map to the remaining symbols.
SYMBOLS, ORDER = 40, 6
SILENT = -1
_CONTEXTS = SYMBOLS ** (ORDER - 1)

# These sizes only control batching and don't affect the decoded paths.
_PART_LENGTH = 32
_BLOCK_LENGTH = 2**14
_POSITIONS_AT_ONCE = 2**17

# Maps n-grams, encoded as base-``SYMBOLS`` integers, to their model costs.
CostFunction = Callable[[np.ndarray], np.ndarray]


def decode_best_paths(
    symbols: np.ndarray, channel: np.ndarray, bounds: np.ndarray, cost_fn: CostFunction
) -> np.ndarray:
    """Return the candidate index at each position along the lowest-cost paths.

    Each lattice in ``bounds`` must end with a position whose only candidate is symbol 0.
    """
    bounds, states = _split_lattices(symbols, channel, bounds)
    starts, ends = bounds[:-1], bounds[1:]
    choices = np.zeros(len(symbols), np.int8)
    is_long = ends - starts > 2 * _PART_LENGTH
    for start, end, state in zip(
        starts[is_long], ends[is_long], states[is_long].tolist()
    ):
        choices[start:end] = _decode_blockwise(
            symbols[start:end], channel[start:end], state, cost_fn
        )
    short_segments = np.flatnonzero(~is_long)
    splits = np.flatnonzero(
        arrays.changes(starts[short_segments] // _POSITIONS_AT_ONCE)
    )[1:]
    for batch in np.split(short_segments, splits):
        _decode_batched(
            symbols,
            channel,
            starts[batch],
            ends[batch],
            states[batch],
            cost_fn,
            choices,
        )
    return choices


def _split_lattices(
    symbols: np.ndarray, channel: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split long lattices, returning the new bounds and the initial state of each segment.

    All paths converge to one state wherever the context contains only unambiguous positions.
    """
    context_len = ORDER - 1
    min_len = max(_PART_LENGTH, context_len)
    n_unambiguous = arrays.lengths_to_bounds(
        (symbols[:, 0] != SILENT) & np.isinf(channel[:, 1:]).all(1)
    )
    eligible = arrays.concat_ranges(
        bounds[:-1] + min_len, (np.diff(bounds) - min_len).clip(0)
    )
    splits = eligible[
        n_unambiguous[eligible] - n_unambiguous[eligible - context_len] == context_len
    ]
    splits = splits[arrays.changes(splits // _PART_LENGTH)]
    states = np.zeros(len(splits), np.int64)
    for distance in range(context_len, 0, -1):
        symbol = symbols[splits - distance, 0]
        states = np.where(symbol > 0, states * SYMBOLS + symbol, 0)
    indices = np.searchsorted(bounds, splits)
    return np.insert(bounds, indices, splits), np.insert(
        np.zeros_like(bounds[1:]), indices, states
    )


def _decode_batched(
    symbols: np.ndarray,
    channel: np.ndarray,
    pos: np.ndarray,
    end: np.ndarray,
    state: np.ndarray,
    cost_fn: CostFunction,
    choices: np.ndarray,
) -> None:
    """Decode the segments ``pos:end`` in lockstep, writing the results into ``choices``."""
    active = np.arange(len(pos))
    cost = np.zeros(len(pos))
    steps = []
    while len(pos):
        path, choice = np.nonzero(np.isfinite(channel[pos]))
        pos, state, cost = (
            pos[path],
            state[path],
            cost[path] + channel[pos[path], choice],
        )
        symbol = symbols[pos, choice]
        is_emitting = (symbol > 0) | (symbol == 0) & (state > 0)
        ngrams = state[is_emitting] * SYMBOLS + symbol[is_emitting]
        cost[is_emitting] += cost_fn(ngrams)
        state[is_emitting] = np.where(symbol[is_emitting] > 0, ngrams % _CONTEXTS, 0)

        best = np.argsort(cost, kind="stable")
        best = best[arrays.factorize(pos[best] * _CONTEXTS + state[best])[1]]
        pos = pos[best]
        end = end[path[best]]
        path = path[best]
        steps.append(
            (
                np.int32([pos, choice[best], active[path]]),
                np.flatnonzero(pos + 1 == end),
            )
        )
        active = np.flatnonzero(pos + 1 < end)
        pos = pos[active] + 1
        end = end[active]
        state = state[best][active]
        cost = cost[best][active]

    # Backtrack from the single final state of each segment.
    backpointers = np.zeros(0, np.int64)
    for survivors, finished in reversed(steps):
        pos, choice, backpointers = survivors[
            :, np.concatenate([backpointers, finished])
        ]
        choices[pos] = choice


def _decode_blockwise(
    symbols: np.ndarray, channel: np.ndarray, state: int, cost_fn: CostFunction
) -> list:
    """Decode one long segment. Backpointers take two bytes per position and state."""
    n_candidates = symbols.shape[1]
    states = (state,)
    costs = [0.0]
    backpointers = array("H")
    state_counts = array("H")
    for start in range(0, len(symbols), _BLOCK_LENGTH):
        block = slice(start, start + _BLOCK_LENGTH)
        tables, states = _build_transition_tables(
            symbols[block], channel[block], states, cost_fn
        )
        for n_states, transitions in tables:
            best_costs = [inf] * n_states
            best_pointers = [0] * n_states
            for source, target, pointer, cost in transitions:
                if (total := costs[source] + cost) < best_costs[target]:
                    best_costs[target], best_pointers[target] = total, pointer
            costs = best_costs
            backpointers.fromlist(best_pointers)
            state_counts.append(n_states)

    choices, offset, target = [], len(backpointers), 0
    for n_states in reversed(state_counts):
        offset -= n_states
        target, choice = divmod(backpointers[offset + target], n_candidates)
        choices.append(choice)
    return choices[::-1]


def _build_transition_tables(
    symbols: np.ndarray,
    channel: np.ndarray,
    states: tuple[int, ...],
    cost_fn: CostFunction,
) -> tuple[list[tuple[int, list]], tuple[int, ...]]:
    """Return each position's state count and weighted transitions, and the final states.

    Reachability doesn't depend on model costs, so ``cost_fn`` is called only once.
    """
    rows = np.column_stack([symbols, channel])
    _, first, row_ids = np.unique(rows.view(f"V{rows[0].nbytes}").ravel(), True, True)
    candidates = [
        [
            (choice, *candidate)
            for choice, candidate in enumerate(zip(*row))
            if candidate[1] < inf
        ]
        for row in zip(symbols[first].tolist(), channel[first].tolist())
    ]
    n_candidates = symbols.shape[1]
    cache = {}
    tables = []
    all_transitions = []
    ngrams = []
    for row_id in row_ids.tolist():
        if (step := cache.get((states, row_id))) is None:
            targets, transitions = {}, []
            for source, state in enumerate(states):
                for choice, symbol, cost in candidates[row_id]:
                    ngram = 0 if symbol == SILENT else state * SYMBOLS + symbol
                    next_state = (
                        state if symbol == SILENT else symbol and ngram % _CONTEXTS
                    )
                    target = targets.setdefault(next_state, len(targets))
                    transitions.append(
                        [source, target, source * n_candidates + choice, cost]
                    )
                    ngrams.append(ngram)
            all_transitions += transitions
            step = cache[states, row_id] = tuple(targets), (len(targets), transitions)
        states, table = step
        tables.append(table)

    ngrams = np.array(ngrams)
    for transition, cost in zip(
        all_transitions, (cost_fn(ngrams) * (ngrams > 0)).tolist()
    ):
        transition[-1] += cost
    return tables, states
