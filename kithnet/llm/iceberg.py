"""Iceberg query for each language's frequent terms, using level-wise byte prefix pruning.

A prefix's document frequency is an upper bound on that of any term starting with it. Short
prefixes are counted first, and only terms whose prefix meets the threshold advance to the next
level, which prunes the long tail of rare terms in bulk. The prefix length doubles at each level,
and a prefix shorter than its level's length is a complete term.

The texts are scanned once. Among a document's terms that share a prefix, only the first in byte
order gets a *credit* at that level, so a prefix's credits sum to its distinct document count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks, texts
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize, materialize_measured

FIRST_PREFIX_BYTES = 4

_CHUNK_BYTES = 8 * 2**20
_TERM_COUNTS_SCHEMA = (
    "lang string, term binary, length int, credits array<int>, "
    "sources array<string>, counts array<int>"
)


def count_frequent_terms(docs: DataFrame, min_documents: int = 30) -> DataFrame:
    """Count the terms that occur in at least ``min_documents`` rows of their ``lang``.

    Returns ``(lang, source, term, count)``. A term is a run of ASCII letters and non-ASCII
    characters of any length, ASCII-lowercased and encoded as UTF-8. A null ``text``, ``lang`` or
    ``source`` is treated as empty. Rows are not deduplicated, other columns are ignored, and empty
    input produces empty output.
    """
    chunk_counts = count_terms_per_chunk(docs)
    levels = iter_frequent_prefixes(chunk_counts, min_documents)
    frequent_terms = (
        reduce(DataFrame.union, levels)
        .filter("complete")
        .selectExpr("lang", "prefix AS term")
    )
    source_counts = chunk_counts.select("lang", "term", "sources", "counts")
    return (
        skew_join(
            source_counts,
            materialize(frequent_terms, "terms"),
            ["lang", "term"],
            "left_semi",
        )
        .selectExpr(
            "lang", "term", "inline(arrays_zip(sources, counts)) AS (source, count)"
        )
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"))
    )


def fill_null_group_keys(docs: DataFrame) -> DataFrame:
    """Select ``(lang, source, text)``, replacing null grouping keys with empty strings."""
    key_exprs = (f"ifnull(string({name}), '') AS {name}" for name in ("lang", "source"))
    return docs.selectExpr(*key_exprs, "text")


def count_terms_per_chunk(docs: DataFrame) -> DataFrame:
    """Return each chunk's distinct terms with ``credits`` per level and ``counts`` per source."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        return map(
            _count_chunk_terms, tasks.iter_chunks_by_key(batches, "lang", _CHUNK_BYTES)
        )

    return materialize(
        tasks.map_partitions(
            fill_null_group_keys(docs), count_partition, _TERM_COUNTS_SCHEMA
        ),
        "tallies",
    )


def iter_frequent_prefixes(
    chunk_counts: DataFrame, min_documents: int
) -> Iterator[DataFrame]:
    """Yield frequent ``(lang, prefix, documents, complete)`` per level until all are complete."""
    candidates = chunk_counts.select("lang", "term", "credits")
    for level in count():
        length = FIRST_PREFIX_BYTES << level
        prefix = F.substring("term", 1, length).alias("prefix")
        frequent_prefixes, metrics = materialize_measured(
            candidates.groupBy("lang", prefix)
            .agg(F.expr(f"sum(credits[{level}]) AS documents"))
            .filter(F.col("documents") >= min_documents)
            .withColumn("complete", F.length("prefix") < length),
            "prefixes",
            unfinished="count_if(NOT complete)",
        )
        yield frequent_prefixes
        if not metrics["unfinished"]:
            return
        long_terms = chunk_counts.filter(F.col("length") >= length).select(
            "lang", "term", "credits", prefix
        )
        incomplete = frequent_prefixes.filter("NOT complete").select("lang", "prefix")
        candidates = skew_join(
            long_terms, incomplete, ["lang", "prefix"], "left_semi"
        ).drop("prefix")


def _count_chunk_terms(chunk: pa.RecordBatch) -> tasks.Columns:
    data, bounds = texts.newline_terminated_bytes(chunk["text"])
    data = texts.ascii_lower(data)
    in_term = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    starts, codes, terms = texts.dictionary_encode_runs(data, in_term)
    order = pc.sort_indices(terms).to_numpy()
    terms = terms.take(order)
    term_ids = np.argsort(order)[codes]
    doc_indices = arrays.parent_indices(np.searchsorted(starts, bounds))

    sources = chunk["source"].dictionary_encode()
    pair_term_ids, source_ids, counts = _count_distinct_pairs(
        term_ids, sources.indices.to_numpy()[doc_indices]
    )
    term_bounds = np.searchsorted(pair_term_ids, np.arange(len(terms) + 1))
    return (
        pa.repeat(chunk["lang"][0], len(terms)),
        terms,
        pc.binary_length(terms),
        _compute_prefix_credits(
            terms, *_count_distinct_pairs(doc_indices, term_ids)[:2]
        ),
        arrays.to_lists(sources.dictionary.take(source_ids), term_bounds),
        arrays.to_lists(counts, term_bounds),
    )


def _compute_prefix_credits(
    terms: pa.Array, doc_indices: np.ndarray, term_ids: np.ndarray
) -> pa.ListArray:
    """Compute credits for each of the sorted ``terms``, up to the level where it is complete."""
    lengths = pc.binary_length(terms).to_numpy()
    num_levels = 1 + np.searchsorted(
        FIRST_PREFIX_BYTES << np.arange(32), lengths, "right"
    )
    bounds = arrays.lengths_to_bounds(num_levels)
    credits = np.zeros(bounds[-1], np.int32)
    prefix_ids = np.zeros(len(terms), np.int32)
    for level in range(num_levels.max(initial=0)):
        active_ids = np.flatnonzero(num_levels > level)
        prefixes = pc.binary_slice(
            terms.take(active_ids), 0, FIRST_PREFIX_BYTES << level
        )
        prefix_ids[active_ids] = prefixes.dictionary_encode().indices.to_numpy()
        level_credits = np.bincount(
            term_ids[arrays.changes(doc_indices, prefix_ids[term_ids])],
            minlength=len(terms),
        )
        credits[bounds[active_ids] + level] = level_credits[active_ids]
        has_next_level = (num_levels > level + 1)[term_ids]
        doc_indices = doc_indices[has_next_level]
        term_ids = term_ids[has_next_level]
    return arrays.to_lists(credits, bounds)


def _count_distinct_pairs(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct pairs from two arrays of small integers, with their counts."""
    pairs = np.sort(first << 32 | second)
    run_starts = np.flatnonzero(arrays.changes(pairs))
    return [
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    ]
