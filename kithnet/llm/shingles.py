"""Represent documents as sets of word shingles, ordered by ascending frequency.

Only ASCII letters are lower-cased. A text shorter than the shingle width yields a single shingle
of all its words, and a text without words yields none. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, places, tasks, texts
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize


def jaccard_threshold_sql(threshold: Fraction, overlap: str, sizes: str) -> str:
    """Build a SQL predicate for Jaccard >= ``threshold``, from ``overlap`` and summed ``sizes``."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"{numerator + denominator}L * ({overlap}) >= {numerator}L * ({sizes})"


def group_identical_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, text_hash, size, representative, copies)`` for each document's shingle set.

    The representative is the smallest id among the ``copies`` with an identical set. A document
    with an empty set represents itself. Rows without an id or a text are dropped.
    """
    schema = "doc_id bigint, text_hash bigint, size bigint, sum bigint, check bigint"
    fingerprints = tasks.map_chunks(
        places.select_keyed_documents(docs), partial(_fingerprints, width=width), schema
    )
    fingerprints = materialize(fingerprints.distinct(), "sets")
    min_doc_id = F.min("doc_id").alias("representative")
    groups = (
        fingerprints.filter("size > 0")
        .groupBy("sum", "check")
        .agg(min_doc_id, F.count("*").alias("n"))
    )
    groups = materialize(groups.filter("n > 1"), "classes")
    members = skew_join(fingerprints, groups, ["sum", "check"]).selectExpr(
        *places.DOC_KEY_COLUMNS,
        "size",
        "ifnull(representative, doc_id) AS representative",
        "ifnull(n, 1) AS copies",
    )
    return materialize(members, "members")


def build_candidate_sets(
    docs: DataFrame, groups: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, size, shared)`` for representatives that could meet the ``threshold``.

    ``shared`` holds the shingles whose frequency exceeds the set's copy count, rarest first. The
    others count towards ``size`` but can't be in any intersection, which prunes most documents.
    """
    corpus = places.select_keyed_documents(docs)
    frequencies = places.find_matching_spans(
        corpus,
        partial(_shingle_positions, width=width),
        lambda matches: (True, matches.count),
        expected=groups.agg(F.sum("size")).first()[0] or 0,
    )

    def min_overlap_sql(overlap: str) -> str:
        return f"{threshold.denominator}L * {overlap} >= {threshold.numerator}L * size"

    candidates = frequencies.join(
        groups.filter("doc_id = representative"), places.DOC_KEY_COLUMNS
    )
    lengths_sql = (
        "transform(labels, (n, at) -> if(n > copies, ends[at] - starts[at], 0))"
    )
    candidates = candidates.filter(
        min_overlap_sql(f"aggregate({lengths_sql}, 0L, (total, n) -> total + n)")
    )
    candidates = materialize(candidates, "hopeful")
    shingle_sets = tasks.map_chunks(
        corpus.join(candidates, places.DOC_KEY_COLUMNS),
        partial(_ordered_sets, width=width),
        "doc_id bigint, text_hash bigint, size bigint, shared array<bigint>",
    )
    shingle_sets = shingle_sets.filter(min_overlap_sql("size(shared)")).dropDuplicates(
        places.DOC_KEY_COLUMNS
    )
    return materialize(shingle_sets, "linkable")


def _hash_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in text order, including duplicates, and each text's bounds."""
    words = texts.words(column, lower_ascii=True)
    # Zero-pad short texts to the width of one shingle.
    padded_bounds = arrays.lengths_to_bounds(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    hashes[arrays.concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes
    counts = np.maximum(np.diff(padded_bounds) - width + 1, 0)
    shingles = arrays.rolling_hashes(hashes, width)[
        arrays.concat_ranges(padded_bounds[:-1], counts)
    ]
    return arrays.mix64(shingles), arrays.lengths_to_bounds(counts)


def _first_occurrences_per_text(
    shingles: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    return arrays.factorize(shingles + text_idx.view(np.uint64))[1]


def _fingerprints(chunk: pa.RecordBatch, width: int) -> tasks.Columns:
    shingles, bounds = _hash_shingles(chunk["text"], width)
    unique_idx = _first_occurrences_per_text(shingles, arrays.parent_indices(bounds))
    shingles, bounds = shingles[unique_idx], np.searchsorted(unique_idx, bounds)
    checksums = (
        arrays.sums(hashes.view(np.int64), bounds)
        for hashes in (shingles, arrays.mix64(shingles))
    )
    return chunk["doc_id"], chunk["text_hash"], np.diff(bounds), *checksums


def _shingle_positions(chunk: pa.RecordBatch, width: int) -> places.Occurrences:
    shingles, bounds = _hash_shingles(chunk["text"], width)
    positions = np.arange(len(shingles)) - bounds[arrays.parent_indices(bounds)]
    return places.Occurrences(bounds, positions, positions + 1, shingles)


def _ordered_sets(chunk: pa.RecordBatch, width: int) -> tasks.Columns:
    shingles, bounds = _hash_shingles(chunk["text"], width)
    starts, ends = places.flatten_spans(chunk["starts"], chunk["ends"], bounds)
    shingle_idx = arrays.concat_ranges(starts, ends - starts)
    frequencies = np.repeat(chunk["labels"].flatten().to_numpy(), ends - starts)
    shingles = shingles[shingle_idx]
    text_idx = arrays.parent_indices(bounds)[shingle_idx]
    unique_idx = _first_occurrences_per_text(shingles, text_idx)
    unique_idx = unique_idx[
        frequencies[unique_idx] > chunk["copies"].to_numpy()[text_idx[unique_idx]]
    ]
    order = unique_idx[
        np.lexsort(
            (shingles[unique_idx], frequencies[unique_idx], text_idx[unique_idx])
        )
    ]
    shared_bounds = np.searchsorted(text_idx[order], np.arange(len(bounds)))
    shared = arrays.to_lists(shingles[order].view(np.int64), shared_bounds)
    return chunk["doc_id"], chunk["text_hash"], chunk["size"], shared
