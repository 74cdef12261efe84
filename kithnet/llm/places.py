"""Find occurrences of keys shared across documents, shuffling a few bytes per occurrence.

The deduplication operators assign a key to every word or every few bytes of a corpus. One row per
key would be many times larger than the text, so keys are shuffled as packed binary payloads:

1. Each chunk of documents pre-aggregates its keys and sends the summaries to their hash buckets.
   A chunk emits at most two records per key, regardless of the key's frequency.
2. Each bucket merges the summaries and sends cross-document matches back to their source chunks.
3. Each chunk's matches are grouped with its *manifest*, which maps them back to document spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks
from kithnet.plans.skew import unique_column_name
from kithnet.plans.staging import materialize

# The text hash distinguishes rows that share a ``doc_id``.
DOC_KEY_COLUMNS = ["doc_id", "text_hash"]

_CHUNK_BYTES = 4 * 2**20
_OCCURRENCES_PER_BUCKET = 600_000

_SHUFFLE_SCHEMA = "bucket bigint, chunk bigint, is_manifest boolean, payload binary"
_SPANS_SCHEMA = "doc_id bigint, text_hash bigint, starts array<int>, ends array<int>, labels array<bigint>"
_MATCH_DTYPE = np.dtype([("slot", "<u4"), ("first_owner", "<i8"), ("count", "<i8")])
_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Occurrences:
    """Ordered key occurrences in a batch of texts. Each covers ``starts:ends`` of its text.

    ``keys`` are uniformly distributed 64-bit hashes. On their own they act as a prefilter with a
    few false positives; with a second hash in ``checks``, all 128 bits must be equal. By default
    every occurrence is ``indexed``. An occurrence's *owner* is its ``doc_id``.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    checks: np.ndarray | None = None
    indexed: np.ndarray | None = None


@dataclass(frozen=True)
class Matches:
    """Matched occurrences, each with its key's count and the smallest ``doc_id`` indexing it."""

    owner: np.ndarray
    indexed: np.ndarray
    first_owner: np.ndarray
    count: np.ndarray


LocateFn = Callable[[pa.RecordBatch], Occurrences]
SelectFn = Callable[[Matches], tuple[np.ndarray | bool, np.ndarray | int]]


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text_hash, text)`` for rows with a non-null id and text."""
    valid_docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    return valid_docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def join_document_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join ``results`` as a nullable struct column; return the DataFrame and column name."""
    result_col = unique_column_name(docs, "found")
    hash_col = unique_column_name(docs, "text_hash")
    join_condition = F.expr(
        f"doc_id = {result_col}.doc_id AND {hash_col} = {result_col}.text_hash"
    )
    hashed_docs = docs.withColumn(hash_col, F.xxhash64("text"))
    return (
        hashed_docs.join(
            results.select(F.struct("*").alias(result_col)), join_condition, "left"
        ).drop(hash_col),
        result_col,
    )


def find_matching_spans(
    docs: DataFrame,
    locate: LocateFn,
    choose: SelectFn,
    expected: int,
    checked: bool = False,
) -> DataFrame:
    """Return ``(doc_id, text_hash, starts, ends, labels)`` for documents with a selected match.

    A key *matches* if one document indexes it and another with a larger ``doc_id`` contains it.
    ``choose`` selects and labels its occurrences; overlapping or adjacent spans with the same text
    and label are merged. ``docs`` must come from :func:`select_keyed_documents`. ``expected`` is
    the approximate total number of occurrences, which have ``checks`` if and only if ``checked``.
    """
    buckets = tasks.choose_group_count(
        docs.sparkSession, expected, _OCCURRENCES_PER_BUCKET
    )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for chunk_index, chunk in enumerate(
            tasks.iter_chunks(batches, "text", _CHUNK_BYTES)
        ):
            chunk_id = TaskContext.get().partitionId() << 32 | chunk_index
            yield from _summarise_chunk(chunk, locate(chunk), chunk_id, buckets)

    # Sort within partitions so that a retried task produces the same chunks.
    summaries = tasks.map_partitions(
        docs.sortWithinPartitions(*DOC_KEY_COLUMNS),
        summarise_partition,
        _SHUFFLE_SCHEMA,
    )
    matches = tasks.map_groups(
        summaries,
        "bucket",
        partial(_match_bucket_keys, checked=checked),
        _SHUFFLE_SCHEMA,
    )
    spans = tasks.map_groups(
        matches, "chunk", partial(_resolve_chunk_spans, choose=choose), _SPANS_SCHEMA
    )
    return materialize(spans.dropDuplicates(DOC_KEY_COLUMNS), "spans")


def flatten_spans(
    starts: pa.ListArray, ends: pa.ListArray, bounds: np.ndarray
) -> list[np.ndarray]:
    """Convert per-text spans to offsets into the concatenated texts, which start at ``bounds``."""
    offsets = bounds[arrays.parent_indices(arrays.from_lists(starts)[1])]
    return [column.flatten().to_numpy() + offsets for column in (starts, ends)]


def unflatten_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Invert :func:`flatten_spans`, returning a list of ``(start, end)`` for each text."""
    span_bounds = np.searchsorted(starts, bounds)
    offsets = bounds[arrays.parent_indices(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    return arrays.to_lists(spans, span_bounds)


def merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent spans with the same text and label.

    Starts and ends must be ascending within each text.
    """
    order = np.lexsort((labels, text_ids))
    text_ids = text_ids[order]
    starts = starts[order]
    ends = ends[order]
    labels = labels[order]
    is_new_span = arrays.changes(text_ids, labels)
    is_new_span[1:] |= starts[1:] > ends[:-1]
    merged = (
        text_ids[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
        labels[is_new_span],
    )
    input_order = np.argsort(order[is_new_span])
    return [column[input_order] for column in merged]


def _summary_dtype(checked: bool) -> np.dtype:
    key_fields = [("key", "<u8"), ("check", "<u8")] if checked else [("key", "<u4")]
    return np.dtype(
        [
            *key_fields,
            ("slot", "<u4"),
            ("owner", "<i8"),
            ("count", "<u4"),
            ("indexed", "?"),
        ]
    )


def _summarise_chunk(
    chunk: pa.RecordBatch, occurrences: Occurrences, chunk_id: int, buckets: int
) -> Iterator[tasks.Columns]:
    """Yield the chunk's per-bucket key summaries, followed by its manifest.

    A key's *slot* is the index of its first occurrence in the chunk.
    """
    n_occurrences = len(occurrences.keys)
    if not n_occurrences:
        return
    owners = np.repeat(chunk["doc_id"].to_numpy(), np.diff(occurrences.bounds))
    indexed = (
        np.ones(n_occurrences, bool)
        if occurrences.indexed is None
        else occurrences.indexed
    )
    key_ids, slots = _factorize_keys(occurrences.keys, occurrences.checks)
    min_owner, max_owner = _min_max_owners(key_ids, len(slots), owners, indexed)

    # Emit one record for each key's max owner, plus one for its min indexing owner if smaller.
    shared_key_ids = np.flatnonzero(min_owner < max_owner)
    record_slots = np.concatenate([slots, slots[shared_key_ids]])
    records = np.empty(
        len(record_slots), _summary_dtype(occurrences.checks is not None)
    )
    records["key"], records["slot"] = occurrences.keys[record_slots], record_slots
    if occurrences.checks is not None:
        records["check"] = occurrences.checks[record_slots]
    records["owner"] = np.concatenate([max_owner, min_owner[shared_key_ids]])
    records["count"] = np.concatenate(
        [np.bincount(key_ids), np.zeros_like(shared_key_ids)]
    )
    records["indexed"] = np.concatenate(
        [min_owner == max_owner, np.ones(len(shared_key_ids), bool)]
    )

    bucket_ids = (occurrences.keys[record_slots] >> 32) * np.uint64(buckets) >> 32
    sort_keys = np.sort(
        bucket_ids << 32 | np.arange(len(record_slots), dtype=np.uint64)
    ).view(np.int64)
    bucket_starts = np.flatnonzero(arrays.changes(sort_keys >> 32))
    payloads = arrays.pack(
        records.take(sort_keys & 0xFFFFFFFF),
        np.append(bucket_starts, len(record_slots)),
    )
    yield _build_payload_columns(
        sort_keys[bucket_starts] >> 32, chunk_id, False, payloads
    )

    manifest_columns = {
        "start_step": np.diff(occurrences.starts, prepend=0).astype(np.int32),
        "length": (occurrences.ends - occurrences.starts).astype(np.int32),
        "behind_slot": (np.arange(n_occurrences) - slots[key_ids]).astype(np.int32),
        "indexed": indexed,
    }
    manifest = chunk.select(DOC_KEY_COLUMNS)
    for name, values in manifest_columns.items():
        manifest = manifest.append_column(
            name, arrays.to_lists(values, occurrences.bounds)
        )
    yield _build_payload_columns(
        bucket_ids.sum() % buckets,
        chunk_id,
        True,
        pa.array([arrays.compress(manifest)]),
    )


def _match_bucket_keys(parcels: pa.RecordBatch, checked: bool) -> tasks.Columns:
    """Return one bucket's cross-document key matches by chunk, passing manifests through."""
    manifests = parcels.filter(parcels["is_manifest"])
    summaries = parcels.filter(pc.invert(parcels["is_manifest"]))
    records, bounds = arrays.unpack(summaries["payload"], _summary_dtype(checked))
    key_ids, first_indices = _factorize_keys(
        records["key"], records["check"] if checked else None
    )
    min_owner, max_owner = _min_max_owners(
        key_ids, len(first_indices), records["owner"].copy(), records["indexed"]
    )

    matched = np.flatnonzero((min_owner < max_owner)[key_ids])
    match_records = np.empty(len(matched), _MATCH_DTYPE)
    match_records["slot"], match_records["first_owner"] = (
        records["slot"][matched],
        min_owner[key_ids[matched]],
    )
    match_records["count"] = np.bincount(key_ids[matched], records["count"][matched])[
        key_ids[matched]
    ]
    chunk_bounds = np.searchsorted(matched, bounds)
    has_matches = np.diff(chunk_bounds) > 0
    payloads = arrays.pack(match_records, chunk_bounds).filter(has_matches)
    return _build_payload_columns(
        parcels["bucket"][0].as_py(),
        np.concatenate([manifests["chunk"], summaries["chunk"].filter(has_matches)]),
        np.repeat([True, False], [len(manifests), len(payloads)]),
        pa.concat_arrays([manifests["payload"].cast(payloads.type), payloads]),
    )


def _resolve_chunk_spans(parcels: pa.RecordBatch, choose: SelectFn) -> tasks.Columns:
    """Map one chunk's key matches back to document spans using its manifest."""
    (compressed,) = parcels["payload"].filter(parcels["is_manifest"])
    manifest = pa.ipc.open_stream(compressed.as_py()).read_next_batch()
    payloads = parcels["payload"].filter(pc.invert(parcels["is_manifest"]))
    match_records, _ = arrays.unpack(payloads, _MATCH_DTYPE)

    def flatten_column(name: str) -> np.ndarray:
        return manifest[name].flatten().to_numpy(zero_copy_only=False)

    text_ids = arrays.parent_indices(arrays.from_lists(manifest["length"])[1])
    match_indices = np.full(len(text_ids), -1)
    match_indices[match_records["slot"]] = np.arange(len(match_records))
    match_indices = match_indices[
        np.arange(len(text_ids)) - flatten_column("behind_slot")
    ]
    positions = np.flatnonzero(match_indices >= 0)
    match_records = match_records.take(match_indices[positions])
    owners = manifest["doc_id"].to_numpy()[text_ids[positions]]

    matches = Matches(
        owners,
        flatten_column("indexed")[positions],
        match_records["first_owner"],
        match_records["count"],
    )
    is_selected, labels = (
        np.broadcast_to(value, positions.shape) for value in choose(matches)
    )
    positions = positions[is_selected]
    starts = np.cumsum(flatten_column("start_step"))[positions]
    text_ids, *spans = merge_spans(
        text_ids[positions],
        starts,
        starts + flatten_column("length")[positions],
        labels[is_selected],
    )
    group_starts = np.flatnonzero(arrays.changes(text_ids))
    span_lists = (
        arrays.to_lists(column, np.append(group_starts, len(text_ids)))
        for column in spans
    )
    return [
        *manifest.select(DOC_KEY_COLUMNS).take(text_ids[group_starts]).columns,
        *span_lists,
    ]


def _factorize_keys(
    keys: np.ndarray, checks: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    if checks is not None:
        keys = arrays.factorize(keys)[0] * len(keys) + arrays.factorize(checks)[0]
    return arrays.factorize(np.ascontiguousarray(keys))


def _min_max_owners(
    key_ids: np.ndarray, n_keys: int, owners: np.ndarray, indexed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per key, the smallest ``doc_id`` that indexes it and the largest that contains it."""
    min_owner = np.full(n_keys, _INT64_MAX)
    max_owner = np.full(n_keys, -_INT64_MAX - 1)
    np.minimum.at(min_owner, key_ids[indexed], owners[indexed])
    np.maximum.at(max_owner, key_ids, owners)
    return min_owner, max_owner


def _build_payload_columns(
    bucket, chunk, is_manifest, payloads: pa.Array
) -> tasks.Columns:
    return [
        *(np.full(len(payloads), value) for value in (bucket, chunk, is_manifest)),
        payloads,
    ]
