"""Deduplicate byte substrings across documents using a sharded suffix array.

Only suffixes with a common prefix need to be adjacent, so the array is built in independent
shards. A suffix's *anchor* is its minimizer: the smallest hash among the short substrings of its
prefix. Each suffix goes to the shard of the first document with that anchor. Suffixes with a
common prefix are therefore always co-located, consecutive ones are usually shuffled as a single
excerpt, and those whose anchor occurs in no other document skip the shuffle.

Each shard is sorted by the difference-cover algorithm, and adjacent prefixes are compared byte by
byte, so hash collisions never cause a removal. A shard skewed by a large group of duplicates is
split by salting. Unresolved excerpts are resharded by anchor and, if needed, by full prefix.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, places, tasks
from kithnet.llm.difference_cover import starts_new_prefix, suffix_array
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize, materialize_measured

# Bytes ``start:end`` of a document. A null ``text`` marks a confirmed duplicate.
_EXCERPT_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, end int, key bigint, text binary"
)
_UNRESOLVED_BYTES_SQL = "sum(if(text IS NULL, 0, end - start))"

_OUTPUT_SCHEMA = (
    "n_bytes bigint, n_removed bigint, removed array<struct<start: int, end: int>>,"
    " kept_bytes binary"
)

_SUFFIXES_PER_EXCERPT = 2**14
_HASH_BATCH_SIZE = 2**15


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed`` spans (end exclusive) and
    ``kept_bytes``, which may contain partial UTF-8 characters. Substrings are matched against the
    original input and never cross document boundaries, and texts are never truncated.
    ``shard_bytes`` controls memory use per task and does not affect the result.

    Null and empty texts have no bytes. Rows that share a ``doc_id`` are not deduplicated against
    each other, and identical rows get identical results. Rows with a null ``doc_id`` are excluded
    from matching and keep all their bytes. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    repeats = (
        _find_duplicate_spans(
            places.select_keyed_documents(docs), min_bytes, shard_bytes
        )
        .groupBy(*places.DOC_KEY_COLUMNS)
        .agg(F.expr("sort_array(collect_set(struct(start, end))) AS spans"))
        .selectExpr(
            *places.DOC_KEY_COLUMNS, "spans.start AS starts", "spans.end AS ends"
        )
    )
    joined, spans_col = places.join_document_results(docs, repeats)
    return tasks.add_computed_columns(
        joined, _remove_spans, _OUTPUT_SCHEMA, ["text", spans_col]
    ).drop(spans_col)


def _find_duplicate_spans(
    corpus: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the duplicate spans to remove, which may overlap."""
    anchor_length = max(length // 2 - 1, 1)
    shared_spans = places.find_matching_spans(
        corpus,
        lambda chunk: _anchor_spans(
            *arrays.from_binary(chunk["text"]), anchor_length, length
        ),
        lambda matches: (True, matches.first_owner),
        expected=2 * places.total_text_bytes(corpus) // (length - anchor_length + 2),
    )
    extract_excerpts = partial(_initial_excerpts, length=length)
    excerpts = tasks.map_chunks(
        corpus.join(shared_spans, places.DOC_KEY_COLUMNS),
        extract_excerpts,
        _EXCERPT_SCHEMA,
    )
    excerpts, remaining = materialize_measured(
        excerpts, "excerpts", size=_UNRESOLVED_BYTES_SQL
    )

    results = [excerpts.limit(0)]
    for next_anchor in (anchor_length, length, None):
        if not remaining["size"]:
            break
        shards = _assign_shards(
            excerpts.filter("text IS NOT NULL"),
            remaining["size"],
            shard_bytes,
            next_anchor,
        )
        find_duplicates = partial(
            _find_shard_duplicates, length=length, next_anchor=next_anchor
        )
        shard_results = tasks.map_groups(
            shards, "shard", find_duplicates, _EXCERPT_SCHEMA
        )
        excerpts, remaining = materialize_measured(
            shard_results, "repeats", size=_UNRESOLVED_BYTES_SQL
        )
        results.append(excerpts.filter("text IS NULL"))
    return reduce(DataFrame.union, results)


def _assign_shards(
    excerpts: DataFrame, total_bytes: int, shard_bytes: int, next_anchor: int | None
) -> DataFrame:
    """Add each excerpt's ``shard``, and the number of ``parts`` into which its key is split.

    A key larger than the mean shard size is salted, provided a later pass can regroup its
    unresolved excerpts. Each pass divides a substring's copy count by the number of excerpts per
    shard, so few copies reach the final pass.
    """
    num_shards = tasks.choose_group_count(
        excerpts.sparkSession, total_bytes, shard_bytes
    )
    if next_anchor:
        num_parts = F.expr(
            f"ceil(sum(end - start) / {total_bytes / num_shards}D) AS parts"
        )
        skewed_keys = materialize(
            excerpts.groupBy("key").agg(num_parts).filter("parts > 1"), "crowded"
        )
        excerpts = skew_join(excerpts, skewed_keys, "key").fillna({"parts": 1})
    else:
        excerpts = excerpts.withColumn("parts", F.lit(1))
    salt = "pmod(xxhash64(doc_id, start), parts)"
    return excerpts.selectExpr(
        "*", f"(pmod(xxhash64(key), {num_shards}) + {salt}) % {num_shards} AS shard"
    )


def _anchor_spans(
    data: np.ndarray, bounds: np.ndarray, anchor_length: int, length: int
) -> places.Occurrences:
    """Return one occurrence per run of suffixes with the same anchor, spanning their prefixes."""
    minimizers = np.zeros(len(data), np.uint64)
    for offset in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        batch_hashes = _minimizer_hashes(
            data[offset : offset + _HASH_BATCH_SIZE + length - 1], anchor_length, length
        )
        minimizers[offset : offset + len(batch_hashes)] = batch_hashes

    stops = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    is_run_start = np.append(arrays.changes(minimizers), True)
    is_run_start[bounds] = is_run_start[stops] = True
    run_bounds = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    has_full_prefix = run_bounds[:-1] < stops[text_idx]
    starts = run_bounds[:-1][has_full_prefix]
    ends = run_bounds[1:][has_full_prefix] + length - 1
    offsets = bounds[text_idx[has_full_prefix]]
    keys = arrays.mix64(minimizers[starts])
    return places.Occurrences(
        np.searchsorted(starts, bounds), starts - offsets, ends - offsets, keys
    )


def _minimizer_hashes(data: np.ndarray, anchor_length: int, length: int) -> np.ndarray:
    """Return the smallest ``anchor_length``-byte substring hash in each ``length``-byte window."""
    uint64_windows = arrays.sliding_uint64_view(data).copy()
    hashes = np.zeros(len(data) - anchor_length + 1, np.uint64)
    for offset in range(0, anchor_length, 8):
        hashes ^= (
            uint64_windows[offset:][: len(hashes)]
            & arrays.BYTE_PREFIX_MASKS[min(anchor_length - offset, 8)]
        )
        hashes *= arrays.GOLDEN_GAMMA
        hashes ^= hashes >> 32
    width = 1
    target_width = length - anchor_length + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _initial_excerpts(chunk: pa.RecordBatch, length: int) -> tasks.Columns:
    data, bounds = arrays.from_binary(chunk["text"])
    starts, ends = places.flatten_spans(chunk["starts"], chunk["ends"], bounds)

    # Split long spans into overlapping excerpts so they can be spread across shards.
    span_idx, starts, ends = arrays.split_spans(
        starts, ends - length + 1, _SUFFIXES_PER_EXCERPT
    )
    ends += length - 1
    keys = chunk["labels"].flatten().take(span_idx)
    return [
        *_to_document_spans(chunk, bounds, 0, starts, ends),
        keys,
        arrays.slice_binary(data, starts, ends),
    ]


def _find_shard_duplicates(
    shard: pa.RecordBatch, length: int, next_anchor: int | None
) -> tasks.Columns:
    """Return the shard's confirmed duplicate spans and the unresolved excerpts of salted keys."""
    data, bounds = arrays.from_binary(shard["text"])
    offsets = shard["start"].to_numpy()
    has_full_prefix = arrays.span_mask(len(data), bounds[:-1], bounds[1:] - length + 1)
    is_duplicate = has_full_prefix & _occurs_in_earlier_doc(
        shard["text"], shard["doc_id"].to_numpy(), length
    )

    starts, ends = arrays.find_runs_per_sequence(is_duplicate, bounds)
    repeats = _to_document_spans(shard, bounds, offsets, starts, ends + length - 1)
    repeats += [
        pa.nulls(len(starts), pa.int64()),
        pa.nulls(len(starts), pa.large_binary()),
    ]

    is_salted = np.repeat(shard["parts"].to_numpy() > 1, np.diff(bounds))
    starts, ends = arrays.find_runs_per_sequence(
        has_full_prefix & is_salted & ~is_duplicate, bounds
    )
    if not len(starts):
        return repeats
    unresolved_texts = arrays.from_binary(
        arrays.slice_binary(data, starts, ends + length - 1)
    )
    anchors = _anchor_spans(*unresolved_texts, next_anchor, length)
    run_idx, *spans, keys = places.merge_spans(
        arrays.parent_indices(anchors.bounds),
        anchors.starts,
        anchors.ends,
        anchors.keys.view(np.int64),
    )
    starts, ends = (starts[run_idx] + column for column in spans)
    unresolved = _to_document_spans(shard, bounds, offsets, starts, ends)
    unresolved += [pa.array(keys), arrays.slice_binary(data, starts, ends)]
    return [pa.concat_arrays(pair) for pair in zip(repeats, unresolved)]


def _occurs_in_earlier_doc(
    excerpts: pa.Array, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag each offset whose next ``length`` bytes also occur under a smaller ``doc_id``.

    Identical excerpts are added to the suffix array only once, with their smallest id.
    """
    encoded = excerpts.dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, bounds = arrays.from_binary(encoded.dictionary)
    min_doc_ids = np.full(len(bounds) - 1, doc_ids.max())
    np.minimum.at(min_doc_ids, codes, doc_ids)
    earliest_ids = np.repeat(min_doc_ids, np.diff(bounds))

    suffixes = suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[
        arrays.span_mask(len(data), bounds[:-1], bounds[1:] - length + 1)[suffixes]
    ]
    group_starts = np.flatnonzero(starts_new_prefix(data, suffixes, length))
    group_sizes = np.diff(group_starts, append=len(suffixes))
    earliest_ids[suffixes] = np.repeat(
        np.minimum.reduceat(earliest_ids[suffixes], group_starts), group_sizes
    )

    sizes = np.diff(bounds)[codes]
    return earliest_ids[arrays.concat_ranges(bounds[codes], sizes)] < np.repeat(
        doc_ids, sizes
    )


def _to_document_spans(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    offsets: np.ndarray | int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list[pa.Array]:
    """Convert buffer spans to document-relative ``(doc_id, text_hash, start, end)`` columns.

    ``offsets`` gives the start of each text within its document.
    """
    row_idx = np.searchsorted(bounds, starts, "right") - 1
    shift = (offsets - bounds[:-1])[row_idx]
    key_columns = batch.select(places.DOC_KEY_COLUMNS).take(row_idx).columns
    return [*key_columns, pa.array(starts + shift), pa.array(ends + shift)]


def _remove_spans(column: pa.Array, repeats: pa.StructArray) -> tasks.Columns:
    data, bounds = arrays.from_binary(column)
    spans = places.flatten_spans(
        *arrays.struct_fields(repeats, "starts", "ends"), bounds
    )
    is_removed = arrays.span_mask(len(data), *spans)
    sizes = np.diff(bounds)
    n_removed = arrays.sums(is_removed, bounds)
    return (
        sizes,
        n_removed,
        places.unflatten_spans(
            *arrays.find_runs_per_sequence(is_removed, bounds), bounds
        ),
        arrays.to_binary(
            data[~is_removed], arrays.lengths_to_bounds(sizes - n_removed)
        ),
    )
