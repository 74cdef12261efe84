"""Deduplicate word sequences across documents using fixed-block anchors.

Every document is split into non-overlapping blocks of half a window, so any window-length
passage contains a complete block. The blocks are indexed, and a block-length sliding window
probes the index at every word.

Each hit is then extended over the words on either side. Extending it against every matching block
would require comparing all pairs of documents that share a phrase. Instead, hits and matched blocks
are each expanded to every full window containing them, and identical windows are matched by their
128-bit fingerprints. Overlapping windows are merged into maximal duplicate spans.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithnet.llm import arrays, places, tasks, texts

_OUTPUT_SCHEMA = (
    "n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>,"
    " kept_text string"
)


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, the maximal ``removed`` spans as word offsets (end exclusive)
    and ``kept_text``, the remaining words joined by single spaces. Windows are matched against
    the original input, and texts are never truncated.

    Null and empty texts have no words. Rows that share a ``doc_id`` are not deduplicated against
    each other, and identical rows get identical results. Rows with a null ``doc_id`` are excluded
    from matching and keep all their words. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    block = (window + 1) // 2
    corpus = places.select_keyed_documents(docs)
    expected_words = places.total_text_bytes(corpus) // texts.BYTES_PER_WORD
    hits = places.find_matching_spans(
        corpus,
        partial(_build_probes, block=block, window=window),
        lambda matches: (matches.indexed | (matches.owner > matches.first_owner), 0),
        expected_words,
    )
    spans = hits.selectExpr("inline(arrays_zip(starts, ends))")
    repeats = places.find_matching_spans(
        corpus.join(hits, places.DOC_KEY_COLUMNS),
        partial(_extend_matches, window=window),
        lambda matches: (matches.owner > matches.first_owner, 0),
        spans.selectExpr("ifnull(sum(ends - starts), 0)").first()[0],
        checked=True,
    )
    joined, spans_col = places.join_document_results(docs, repeats)
    return tasks.add_computed_columns(
        joined, _remove_spans, _OUTPUT_SCHEMA, ["text", spans_col]
    ).drop(spans_col)


def _build_probes(chunk: pa.RecordBatch, block: int, window: int) -> places.Occurrences:
    """Build a probe per ``block``-word n-gram, spanning the starts of the windows containing it."""
    words = texts.words(chunk["text"])
    word_idx, bounds = words.windows(block)
    text_idx = arrays.parent_indices(bounds)
    positions = word_idx - words.bounds[text_idx]
    return places.Occurrences(
        bounds,
        starts=np.maximum(positions + block - window, 0),
        ends=np.minimum(
            positions + 1, np.maximum(words.counts - window + 1, 0)[text_idx]
        ),
        keys=arrays.rolling_hashes(words.hashes, block)[word_idx],
        indexed=positions % block == 0,
    )


def _extend_matches(chunk: pa.RecordBatch, window: int) -> places.Occurrences:
    """Expand each text's block hits into full windows."""
    words = texts.words(chunk["text"])
    starts, ends = places.flatten_spans(chunk["starts"], chunk["ends"], words.bounds)
    word_idx = arrays.concat_ranges(starts, ends - starts)
    bounds = np.searchsorted(word_idx, words.bounds)
    positions = word_idx - words.bounds[arrays.parent_indices(bounds)]
    return places.Occurrences(
        bounds,
        starts=positions,
        ends=positions + window,
        keys=arrays.rolling_hashes(words.hashes, window)[word_idx],
        checks=arrays.rolling_hashes(arrays.mix64(words.hashes), window)[word_idx],
    )


def _remove_spans(column: pa.Array, repeats: pa.StructArray) -> tasks.Columns:
    words = texts.words(column)
    starts, ends = places.flatten_spans(
        *arrays.struct_fields(repeats, "starts", "ends"), words.bounds
    )
    is_removed = arrays.span_mask(len(words.starts), starts, ends)

    # Copy each kept word with its trailing whitespace byte as a space, except for a text's last.
    kept_idx = np.flatnonzero(~is_removed)
    bounds = np.searchsorted(kept_idx, words.bounds)
    lengths = words.ends[kept_idx] - words.starts[kept_idx] + 1
    lengths[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
    normalized = words.data.copy()
    normalized[words.ends] = ord(" ")
    data = normalized[arrays.concat_ranges(words.starts[kept_idx], lengths)]
    return (
        words.counts,
        arrays.sums(is_removed, words.bounds),
        places.unflatten_spans(starts, ends, words.bounds),
        texts.to_strings(
            arrays.to_binary(data, arrays.lengths_to_bounds(lengths)[bounds])
        ),
    )
