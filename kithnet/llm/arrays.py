"""NumPy helpers for hashing and for ragged arrays (many short sequences in one flat array).

``bounds`` always holds Arrow-style offsets: sequence ``i`` spans ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, zero-padded past the end."""
    hashes = values.astype(np.uint64)
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += values[shift:]
    return hashes


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based code for each key and the index of each code's first occurrence."""
    codes, _ = pd.factorize(keys)
    return codes, np.flatnonzero(changes(np.maximum.accumulate(codes)))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_runs_per_sequence(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`find_runs`, but split runs at sequence boundaries."""
    inner_bounds = np.unique(bounds[(bounds > 0) & (bounds < len(mask))])
    split_points = inner_bounds[mask[inner_bounds - 1] & mask[inner_bounds]]
    starts, ends = find_runs(mask)
    return np.sort(np.append(starts, split_points)), np.sort(
        np.append(ends, split_points)
    )


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any span. Spans may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges of the given spans."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def split_spans(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> list[np.ndarray]:
    """Split spans into chunks of at most ``max_length``; return span indices, starts and ends."""
    counts = (ends - starts - 1) // max_length + 1
    span_indices = np.repeat(np.arange(len(starts)), counts)
    starts = starts[span_indices] + max_length * concat_ranges(
        np.zeros_like(counts), counts
    )
    return [span_indices, starts, np.minimum(ends[span_indices], starts + max_length)]


def sums(values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and bounds of a list column, treating null lists as empty."""
    return column.flatten(), lengths_to_bounds(
        column.value_lengths().fill_null(0).to_numpy()
    )


def struct_fields(column: pa.StructArray, *names: str) -> list[pa.Array]:
    """Extract the named fields of a struct column. A null struct gives null fields."""
    return [pc.struct_field(column, name) for name in names]


def slice_binary(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Return the given spans of ``data`` as a binary column."""
    return to_binary(
        data[concat_ranges(starts, ends - starts)], lengths_to_bounds(ends - starts)
    )


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a binary or string column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each record group into one binary value, byte-transposed to aid shuffle compression."""
    width = records.itemsize
    packed = np.empty(len(records) * width, np.uint8)
    offsets, strides = _packed_offsets_and_strides(bounds, width)
    for column in records.view(np.uint8).reshape(-1, width).T:
        packed[offsets] = column
        offsets += strides
    return to_binary(packed, bounds * width)


def unpack(payloads: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    packed, bounds = from_binary(payloads)
    bounds = bounds // dtype.itemsize
    records = np.empty(bounds[-1], dtype)
    offsets, strides = _packed_offsets_and_strides(bounds, dtype.itemsize)
    for column in records.view(np.uint8).reshape(-1, dtype.itemsize).T:
        column[:] = packed[offsets]
        offsets += strides
    return records, bounds


def _packed_offsets_and_strides(
    bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed offset of each record's first byte and the stride between its bytes."""
    lengths = np.diff(bounds)
    return concat_ranges(bounds[:-1] * width, lengths), np.repeat(lengths, lengths)


def compress(batch: pa.RecordBatch) -> bytes:
    """Serialize the batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
