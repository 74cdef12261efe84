"""Exact frequent-phrase counts for a corpus, using Rabin-Karp fingerprints.

Nearly all n-grams are rare, so only those with a frequent fingerprint are decoded to strings:

1. Materialize the texts as single-language *blocks* of dictionary-encoded tokens.
2. Fingerprint every n-gram in a block with a rolling hash. Shuffle each distinct n-gram's count
   to its fingerprint's bucket, along with a *pointer* to one occurrence.
3. Sum the counts in each bucket and keep the pointers of the frequent fingerprints.
4. Resolve those pointers against their blocks and re-aggregate the counts by phrase text.

Occurrences are compared token by token within a block and by text across blocks, so a fingerprint
collision adds a little work but never changes a count. To limit skew, each block emits one
pre-aggregated record per phrase, and buckets process their records in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks, texts
from kithnet.plans.staging import materialize, materialize_measured

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

_IN_WORD, _BETWEEN_WORDS, _BETWEEN_PIECES = range(3)
_BYTE_KINDS = np.full(256, _IN_WORD, np.uint8)
_BYTE_KINDS[list(b" \t")], _BYTE_KINDS[list(SEGMENT_DELIMITERS)] = (
    _BETWEEN_WORDS,
    _BETWEEN_PIECES,
)

_BLOCK_BYTES = 6 * 2**20
_NGRAMS_PER_BUCKET = 1_500_000
_HASH_BASE = int(arrays.GOLDEN_GAMMA)

# A fingerprint's high 32 bits select the bucket, and its low 32 bits are the ``key`` within it.
_POINTER_FIELDS = [("at", "<u4"), ("width", "u1"), ("count", "<u4")]
_SENT = np.dtype([("key", "<u4"), *_POINTER_FIELDS])
_RETURNED = np.dtype(_POINTER_FIELDS)
_SHUFFLE_SCHEMA = "bucket bigint, block bigint, payload binary"
_RESOLVED_PHRASES_SCHEMA = "bucket bigint, lang string, phrases binary, counts binary"
_COUNT_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PhraseCounts:
    """Materialized tables: ``phrases(lang, phrase, width, count)`` and ``totals(lang, n)``."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, fingerprint_bits: int = 64
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words seen at least ``min_count`` times per ``lang``.

    Each full ``text`` is ASCII-lowercased, split into segments on ``SEGMENT_DELIMITERS`` and
    tokenized on spaces and tabs. A phrase is a run of consecutive words within a segment, joined
    by single spaces. Overlapping occurrences all count. ``n`` is the word count per language.

    Null text is treated as empty and a null language as ``und``. Rows are not deduplicated, other
    columns are ignored, and empty input produces empty tables. ``fingerprint_bits`` affects
    performance only, never the result.
    """
    if not (1 <= max_words <= 255 and min_count >= 1 and 1 <= fingerprint_bits <= 64):
        raise ValueError(
            "need 1 to 255 max_words, 1 to 64 fingerprint_bits and min_count >= 1"
        )
    text_df = docs.selectExpr(
        f"ifnull(string(lang), '{UNKNOWN_LANGUAGE}') AS lang", "text"
    )
    blocks = tasks.map_partitions(
        text_df, _build_token_blocks, "lang string, n bigint, payload binary"
    )
    blocks, metrics = materialize_measured(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        "blocks",
        n="ifnull(sum(n), 0)",
    )

    num_buckets = tasks.choose_group_count(
        docs.sparkSession, max_words * metrics["n"], _NGRAMS_PER_BUCKET
    )
    emit_fn = partial(
        _emit_ngrams, max_words=max_words, buckets=num_buckets, bits=fingerprint_bits
    )
    ngrams = tasks.map_partitions(
        blocks.withColumn("seed", F.xxhash64("lang")), emit_fn, _SHUFFLE_SCHEMA
    )
    filter_fn = partial(_filter_frequent_pointers, min_count=min_count)
    pointers = materialize(
        tasks.stream_groups(ngrams, "bucket", filter_fn, _SHUFFLE_SCHEMA), "pointers"
    )

    pointers_and_blocks = pointers.unionByName(
        blocks.drop("n"), allowMissingColumns=True
    )
    resolved = tasks.map_groups(
        pointers_and_blocks, "block", _resolve_phrases, _RESOLVED_PHRASES_SCHEMA
    )
    phrase_counts = (
        tasks.stream_groups(
            resolved,
            "bucket",
            _sum_phrase_counts,
            "lang string, phrase binary, count bigint",
        )
        .groupBy("lang", F.col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
        .selectExpr("lang", "phrase", "size(split(phrase, ' ')) AS width", "count")
    )
    totals = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    return PhraseCounts(
        materialize(phrase_counts, "phrases"), materialize(totals, "totals")
    )


class RollingHasher:
    """Computes the Rabin-Karp hash of any window of ``values`` from two prefix sums mod 2 ** 64."""

    def __init__(self, values: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(values), base, np.uint64))

        self._prefixes = np.cumsum(np.insert(values * powers(_HASH_BASE), 0, 0))
        self._shifts = powers(pow(_HASH_BASE, -1, 2**64))

    def hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        return (self._prefixes[starts + width] - self._prefixes[starts]) * self._shifts[
            starts
        ]


@dataclass(frozen=True)
class _TokenBlock:
    """Encoded tokens: ``words`` indexes into ``vocabulary`` and ``opens`` flags segment starts."""

    vocabulary: pa.Array
    words: np.ndarray
    opens: np.ndarray

    @classmethod
    def from_texts(cls, column: pa.Array) -> _TokenBlock:
        data = texts.ascii_lower(texts.newline_terminated_bytes(column)[0])
        byte_kinds = _BYTE_KINDS[data]
        starts, token_ids, vocabulary = texts.dictionary_encode_runs(
            data, byte_kinds == _IN_WORD
        )
        is_segment_start = np.zeros(len(token_ids) + 1, bool)
        is_segment_start[
            np.searchsorted(starts, np.flatnonzero(byte_kinds == _BETWEEN_PIECES))
        ] = True
        return cls(vocabulary, token_ids, is_segment_start)

    @classmethod
    def from_bytes(cls, payload: pa.Scalar) -> _TokenBlock:
        batch = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        vocabulary, token_ids, is_segment_start = (
            column.flatten() for column in batch.columns
        )
        return cls(
            vocabulary,
            token_ids.to_numpy(),
            is_segment_start.to_numpy(zero_copy_only=False),
        )

    def to_bytes(self) -> bytes:
        columns = {
            name: arrays.to_lists(array, [0, len(array)])
            for name, array in vars(self).items()
        }
        return arrays.compress(pa.record_batch(columns))

    def grams(self, max_words: int, seed: int, bits: int) -> Iterator[tuple]:
        """Yield ``(width, fingerprints, starts, counts)`` for each width's distinct n-grams."""
        data, bounds = arrays.from_binary(self.vocabulary)
        hashes = texts.Tokens(data, bounds[:-1], bounds[1:], bounds).hashes
        hasher = RollingHasher(
            arrays.mix64(hashes ^ np.uint64(seed % 2**64))[self.words]
        )
        starts = np.arange(len(self.words))
        for width in range(1, max_words + 1):
            fingerprints = arrays.mix64(
                hasher.hashes(starts, width) >> np.uint64(64 - bits)
            )
            group_ids, first_idx = arrays.factorize(fingerprints)
            # Count hash collisions separately: their tokens differ from the group's first n-gram.
            representatives = first_idx[group_ids]
            for offset in range(width):
                token_ids = self.words[starts + offset]
                collisions = np.flatnonzero(token_ids != token_ids[representatives])
                representatives[collisions] = collisions
            counts = np.bincount(representatives)
            output_idx = np.flatnonzero(counts)
            yield width, fingerprints[output_idx], starts[output_idx], counts[
                output_idx
            ]
            starts = starts[~self.opens[starts + width]]

    def spelled(self, starts: np.ndarray, widths: np.ndarray) -> pa.Array:
        words = self.vocabulary.take(self.words[arrays.concat_ranges(starts, widths)])
        return _join_strings(words, arrays.lengths_to_bounds(widths), b" ")


def _build_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    for chunk in tasks.iter_chunks_by_key(batches, "lang", _BLOCK_BYTES):
        block = _TokenBlock.from_texts(chunk["text"])
        if len(block.words):
            yield chunk["lang"][:1], [len(block.words)], [block.to_bytes()]


def _emit_ngrams(
    batches: Iterator[pa.RecordBatch], max_words: int, buckets: int, bits: int
) -> Iterator[tasks.Columns]:
    for batch in batches:
        for block_id, seed, payload in zip(
            batch["block"], batch["seed"], batch["payload"]
        ):
            records, bucket_ids = [], []
            ngrams = _TokenBlock.from_bytes(payload).grams(
                max_words, seed.as_py(), bits
            )
            for width, fingerprints, starts, counts in ngrams:
                records.append(chunk := np.empty(len(starts), _SENT))
                chunk["key"], chunk["at"] = fingerprints, starts
                chunk["width"], chunk["count"] = width, counts
                bucket_ids.append((fingerprints >> 32) * np.uint64(buckets) >> 32)
            bucket_ids, payloads = _pack_by_partition(
                np.concatenate(bucket_ids), np.concatenate(records)
            )
            yield bucket_ids, pa.repeat(block_id, len(bucket_ids)), payloads


def _filter_frequent_pointers(
    portions: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[tasks.Columns]:
    """Yield a bucket's frequent-key pointers, buffering only keys still below ``min_count``."""
    records = np.empty(0, _SENT)
    block_ids = np.empty(0, np.int64)
    frequent_keys = records["key"]
    for batch in portions:
        new_records, bounds = arrays.unpack(batch["payload"], _SENT)
        records = np.concatenate([records, new_records])
        block_ids = np.concatenate(
            [block_ids, np.repeat(batch["block"].to_numpy(), np.diff(bounds))]
        )
        group_ids, first_idx = arrays.factorize(np.ascontiguousarray(records["key"]))
        keys = records["key"][first_idx]
        is_frequent = (np.bincount(group_ids, records["count"]) >= min_count) | np.isin(
            keys, frequent_keys
        )
        frequent_keys = np.union1d(frequent_keys, keys[is_frequent])
        emit_mask = is_frequent[group_ids]

        block_starts = np.flatnonzero(arrays.changes(block_ids[emit_mask]))
        pointers = records.compress(emit_mask)[list(_RETURNED.names)].astype(_RETURNED)
        payloads = arrays.pack(pointers, np.append(block_starts, len(pointers)))
        yield pa.repeat(batch["bucket"][0], len(block_starts)), block_ids[emit_mask][
            block_starts
        ], payloads
        records = records.compress(~emit_mask)
        block_ids = block_ids[~emit_mask]


def _resolve_phrases(rows: pa.RecordBatch) -> tasks.Columns:
    """Resolve one block's pointers to newline-delimited phrases, preserving their buckets."""
    block_row = rows.filter(rows["bucket"].is_null())
    pointer_rows = rows.filter(rows["bucket"].is_valid())
    pointers, bounds = arrays.unpack(pointer_rows["payload"], _RETURNED)
    starts, widths = (pointers[name].astype(np.int64) for name in ("at", "width"))
    return (
        pointer_rows["bucket"],
        pa.repeat(block_row["lang"][0], len(pointer_rows)),
        _join_strings(
            _TokenBlock.from_bytes(block_row["payload"][0]).spelled(starts, widths),
            bounds,
            b"\n",
        ),
        arrays.pack(np.ascontiguousarray(pointers["count"]), bounds),
    )


def _sum_phrase_counts(portions: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    for batch in portions:
        counts, bounds = arrays.unpack(batch["counts"], _COUNT_DTYPE)
        phrases = pc.split_pattern(batch["phrases"], b"\n").flatten()
        row_idx = arrays.parent_indices(bounds)
        lang_ids = (
            batch["lang"]
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)[row_idx]
        )
        phrase_ids = phrases.dictionary_encode().indices.to_numpy()
        group_ids, first_idx = arrays.factorize(lang_ids * len(phrases) + phrase_ids)
        totals = np.bincount(group_ids, counts).astype(np.int64)
        yield batch["lang"].take(row_idx[first_idx]), phrases.take(first_idx), totals


def _pack_by_partition(
    partition_ids: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct ``partition_ids`` and the packed records for each."""
    sort_keys = np.sort(
        partition_ids << 32 | np.arange(len(partition_ids), dtype=np.uint64)
    ).view(np.int64)
    starts = np.flatnonzero(arrays.changes(sort_keys >> 32))
    payloads = arrays.pack(
        records.take(sort_keys & 0xFFFFFFFF), np.append(starts, len(partition_ids))
    )
    return sort_keys[starts] >> 32, payloads


def _join_strings(values: pa.Array, bounds: np.ndarray, separator: bytes) -> pa.Array:
    return pc.binary_join(
        arrays.to_lists(values, bounds), pa.scalar(separator, values.type)
    )
