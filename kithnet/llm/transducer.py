"""Byte-level BPE as two state machines: bytes to tokens, and tokens back to text."""

from __future__ import annotations

from array import array
from collections.abc import Mapping
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithnet.llm import arrays

ID_TYPE = np.dtype("<u4")

_NO_MERGE = 2**32

# The input alphabet is the 256 byte values plus an end-of-piece marker.
_END, _SYMBOLS = 256, 257

_PIECES_AT_ONCE, _LONG_PIECE = 8192, 32
_SLOT_BITS = 20


class Transducer:
    """A deterministic transducer from bytes to token ids, with lazily built arcs.

    A state is the bytes read but not yet emitted. The token covering the latest byte must start
    at a split point where the remaining pending bytes are a prefix of some token. BPE encodes the
    input before a token boundary as if the text ended there. The common prefix of the encodings
    up to all such split points is therefore final regardless of later input, and the arc emits
    it. As a result, the lookahead depends on the vocabulary rather than the input length.

    To bound memory, the states and arcs are cleared and rebuilt once ``max_arcs`` is reached.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 800_000):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._merged = lru_cache(2**15)(self._merge)
        self._forget()

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece into token ids, packed as ``ID_TYPE``."""
        starts = range(0, max(len(pieces), 1), _PIECES_AT_ONCE)
        return pa.concat_arrays(
            [self._run(pieces.slice(i, _PIECES_AT_ONCE)) for i in starts]
        )

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any state built so far."""
        return max(map(len, self._pending))

    def _run(self, pieces: pa.Array) -> pa.Array:
        """Encode short pieces as a vectorized batch and long ones individually, preserving order."""
        is_long = pc.binary_length(pieces).to_numpy() > _LONG_PIECE
        short_ids = self._run_together(*arrays.from_binary(pieces.filter(~is_long)))
        long_pieces = pieces.filter(is_long).cast(short_ids.type).to_pylist()
        ids = pa.concat_arrays(
            [short_ids, pa.array(map(self._run_alone, long_pieces), short_ids.type)]
        )
        return ids.take(
            np.where(is_long, len(short_ids) + is_long.cumsum(), (~is_long).cumsum())
            - 1
        )

    def _run_alone(self, piece: bytes) -> bytes:
        state, ids = 0, array("I")
        for symbol in chain(piece, [_END]):
            if len(self._arcs) >= self._max_arcs:
                pending = self._pending[state]
                self._forget()
                state = self._state_of(pending)
            arc = self._arc(state * _SYMBOLS + symbol)
            ids += self._emitted[
                self._emitted_bounds[arc] : self._emitted_bounds[arc + 1]
            ]
            state = self._targets[arc]
        return np.asarray(ids, ID_TYPE).tobytes()

    def _run_together(self, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
        if len(self._arcs) >= self._max_arcs:
            self._forget()
        symbols = np.insert(data.astype(np.int64), bounds[1:], _END)
        bounds = bounds + np.arange(len(bounds))
        path = np.empty_like(symbols)
        positions = bounds[:-1]
        states = 0
        while len(positions):
            path[positions] = self._look_up(states * _SYMBOLS + symbols[positions])
            positions = positions[symbols[positions] != _END]
            positions, states = (
                positions + 1,
                np.asarray(self._targets)[path[positions]],
            )
        starts, ends = (
            np.asarray(self._emitted_bounds)[path + offset] for offset in (0, 1)
        )
        ids = np.asarray(self._emitted, ID_TYPE)[
            arrays.concat_ranges(starts, ends - starts)
        ]
        return arrays.to_binary(
            ids, ID_TYPE.itemsize * arrays.lengths_to_bounds(ends - starts)[bounds]
        )

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up arc ids by transition key in a direct-mapped cache, filling in any misses."""
        slots = (keys.view(np.uint64) * arrays.GOLDEN_GAMMA >> 64 - _SLOT_BITS).view(
            np.int64
        )
        cached_keys, arcs = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        missing_keys, first, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        resolved_arcs = np.array(
            [self._arc(key) for key in missing_keys.tolist()], np.int64
        )
        self._slots[slots[misses[first]]] = np.column_stack(
            [missing_keys, resolved_arcs]
        )
        arcs[misses] = resolved_arcs[inverse]
        return arcs

    def _arc(self, key: int) -> int:
        """Return the arc id for a packed ``(state, symbol)`` key, building the arc if needed."""
        if key not in self._arcs:
            state, symbol = divmod(key, _SYMBOLS)
            pending = self._pending[state]
            if symbol == _END:
                final_tokens = self._merged(pending)
            else:
                pending += bytes([symbol])
                split_points = [
                    i for i in range(len(pending)) if pending[i:] in self._beginnings
                ]
                final_tokens = commonprefix(
                    [self._merged(pending[:i]) for i in split_points]
                )
            self._arcs[key] = len(self._arcs)
            self._targets.append(self._state_of(pending[sum(map(len, final_tokens)) :]))
            self._emitted.extend(self._ranks[token] for token in final_tokens)
            self._emitted_bounds.append(len(self._emitted))
        return self._arcs[key]

    def _state_of(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending]

    def _forget(self) -> None:
        self._pending, self._states = [b""], {b"": 0}
        self._arcs: dict[int, int] = {}
        self._targets, self._emitted, self._emitted_bounds = (
            array("q"),
            array("I"),
            array("q", [0]),
        )
        self._slots = np.full((2**_SLOT_BITS, 2), -1)

    def _merge(self, data: bytes) -> tuple[bytes, ...]:
        """Apply BPE merges to a short byte string, lowest rank first and leftmost on ties."""
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(data[i : i + 2], _NO_MERGE) for i in range(len(data) - 1)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return tuple(parts)


# Valid continuation byte ranges for each UTF-8 lead byte.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_CONTINUATIONS = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE0, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF0, 0xF5),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering characters split across tokens.

    ``data`` and ``bounds`` hold the bytes for each id; the last entry is used for unknown ids.
    Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self._data = data
        self._starts = bounds[:-1]
        self._lengths = np.diff(bounds)
        self._held = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode ``ids`` and return the complete characters, buffering any partial one."""
        spans = (
            column.take(ids, mode="clip") for column in (self._starts, self._lengths)
        )
        data = self._held + self._data[arrays.concat_ranges(*spans)].tobytes()
        complete_length = len(data) - _incomplete_utf8_length(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush buffered bytes and reset the decoder for a new stream."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


def _incomplete_utf8_length(data: bytes) -> int:
    """Return the length of the trailing incomplete UTF-8 sequence, or 0 if there is none.

    The state is the continuation ranges still expected. Any lead byte resets it, so only the last
    three bytes need to be checked.
    """
    expected, consumed = (), 0
    for byte in data[-3:]:
        if expected and byte in expected[0]:
            expected, consumed = expected[1:], consumed + 1
        else:
            expected = _CONTINUATIONS.get(byte, ())
            consumed = 1
    return consumed if expected else 0
