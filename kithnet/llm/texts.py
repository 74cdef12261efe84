"""Convert a text column to flat arrays of bytes, words or characters. Nulls count as empty text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from kithnet.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rough average, used only to estimate shuffle sizes.
BYTES_PER_WORD = 6

_SPACE, _LETTER, _MARK = range(3)
_BYTE_KINDS = np.full(256, _LETTER, np.uint8)
_BYTE_KINDS[[byte for byte in range(128) if not chr(byte).isalnum()]] = _MARK
_BYTE_KINDS[list(b" \t\n\v\f\r")] = _SPACE


@dataclass
class Tokens:
    """Token spans ``starts:ends`` in ``data``, with per-text token offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, computed over all of its bytes."""
        uint64_view = arrays.sliding_uint64_view(self.data)
        lengths = self.ends - self.starts

        def hash_block(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block = (
                uint64_view[offsets]
                & arrays.BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            return arrays.mix64(
                block + remaining.astype(np.uint64) * arrays.GOLDEN_GAMMA
            )

        hashes = hash_block(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_tokens] - 1) // 8
        token = np.repeat(long_tokens, extra_blocks)
        offsets = 8 * arrays.concat_ranges(np.ones_like(long_tokens), extra_blocks)
        np.add.at(
            hashes,
            token,
            hash_block(self.starts[token] + offsets, lengths[token] - offsets),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-token sliding window, and per-text window offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(self.bounds[:-1], counts), arrays.lengths_to_bounds(
            counts
        )


def newline_terminated_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return UTF-8 bytes and offsets, appending a newline to each text to delimit its last word."""
    data, bounds = arrays.from_binary(column)
    return np.insert(data, bounds[1:], ord("\n")), bounds + np.arange(len(bounds))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data >= 0x09) & (data <= 0x0D)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)


def dictionary_encode_runs(
    data: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the byte runs selected by ``mask`` as ``(starts, indices, dictionary)``."""
    starts, ends = arrays.find_runs(mask)
    encoded = arrays.to_binary(
        data[mask], arrays.lengths_to_bounds(ends - starts)
    ).dictionary_encode()
    return starts, encoded.indices.to_numpy(), encoded.dictionary


def words(column: pa.Array, lower_ascii: bool = False) -> Tokens:
    """Split each text on ASCII whitespace, equivalent to matching ``WORD_PATTERN``."""
    data, bounds = newline_terminated_bytes(column)
    if lower_ascii:
        data = ascii_lower(data)
    starts, ends = arrays.find_runs(~is_space(data))
    return Tokens(data, starts, ends, np.searchsorted(starts, bounds))


def tokenize(column: pa.Array, marks: bool = True) -> Tokens:
    """Split each text into alphanumeric runs, plus ASCII punctuation runs if ``marks`` is set."""
    data, bounds = newline_terminated_bytes(column)
    kinds = _BYTE_KINDS[data]
    edges = np.flatnonzero(arrays.changes(kinds))
    token_runs = np.flatnonzero(
        kinds[edges] != _SPACE if marks else kinds[edges] == _LETTER
    )
    starts = edges[token_runs]
    return Tokens(data, starts, edges[token_runs + 1], np.searchsorted(starts, bounds))


def to_strings(column: pa.Array) -> list[str]:
    """Decode the column to Python strings, replacing invalid UTF-8 with U+FFFD."""
    values = column.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in values]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
