"""Test that word-level and byte-level substring deduplication match brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kithnet.llm import queries
from kithnet.llm.difference_cover import suffix_array
from kithnet.llm.substrings import remove_repeated_words
from kithnet.llm.suffixes import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_and_check_columns,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    run_sql,
    table,
    count_by_columns,
)


def expected_words(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_rows = [(doc_id, brute_force.words(text)) for doc_id, text in rows]
    return _expected(tokenized_rows, window, " ".join)


def expected_bytes(rows: list[tuple], length: int) -> list[tuple]:
    return _expected(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], length, bytes
    )


def _expected(rows: list[tuple], width: int, join_fn) -> list[tuple]:
    results = []
    for (doc_id, items), mask in zip(rows, brute_force.removal_masks(rows, width)):
        deduplicated = join_fn(compress(items, (not removed for removed in mask)))
        results.append(
            (doc_id, len(items), sum(mask), brute_force.true_runs(mask), deduplicated)
        )
    return results


def actual_results(result_df, size_col: str, content_col: str) -> Counter:
    rows = collect_and_check_columns(result_df)
    for row in rows:
        row["removed"] = tuple((span["start"], span["end"]) for span in row["removed"])
    return count_by_columns(
        rows, "doc_id", size_col, "n_removed", "removed", content_col
    )


def small_alphabet_rows(seed: int) -> list[tuple]:
    """Generate texts from a two-letter alphabet so that repeats of every length and alignment occur."""
    rng = random.Random(seed)
    ids = rng.sample(range(1000), 60)
    return [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60)))) for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("rows", "window"),
    [
        (edge_case_rows(), 13),
        (small_alphabet_rows(1), 13),
        (small_alphabet_rows(2), 10),
        ([], 13),
    ],
)
def test_removed_words_match_brute_force(spark, rows, window):
    result = remove_repeated_words(make_documents_df(spark, rows), window)
    assert actual_results(result, "n_words", "kept_text") == Counter(
        expected_words(rows, window)
    )


@pytest.mark.parametrize(
    ("rows", "length"), [(edge_case_rows(), 50), (small_alphabet_rows(3), 21), ([], 50)]
)
def test_removed_bytes_match_brute_force(spark, rows, length):
    result = remove_repeated_bytes(make_documents_df(spark, rows), length)
    assert actual_results(result, "n_bytes", "kept_bytes") == Counter(
        expected_bytes(rows, length)
    )


def test_only_full_window_repeats_are_removed_at_any_offset(spark):
    rows = []
    for offset in range(8):
        passage = [f"w{offset}.{i}" for i in range(13)]
        rows.append((offset, " ".join(["lead"] * offset + passage + ["tail"])))
        rows.append((100 + offset, " ".join(["other", *passage[:12], "end"])))
        rows.append((200 + offset, " ".join(["yet", *passage, "more"])))
    result = collect_and_check_columns(
        remove_repeated_words(make_documents_df(spark, rows))
    )
    assert Counter((row["doc_id"] // 100, row["n_removed"]) for row in result) == {
        (0, 0): 8,
        (1, 0): 8,
        (2, 13): 8,
    }


def test_splitting_oversized_shards_preserves_result(skewed):
    base_text = generate_text(8, 40)
    rows = [
        (900 - n, apply_random_edits(base_text, n, edits=n % 3)) for n in range(300)
    ]
    rows += [(1000, "xy" * 20_000), (1001, "yx" * 20_000)]
    result = remove_repeated_bytes(make_documents_df(skewed, rows), shard_bytes=600)
    assert actual_results(result, "n_bytes", "kept_bytes") == Counter(
        expected_bytes(rows, 50)
    )


@given(st.lists(st.integers(1, 3), max_size=200) | st.lists(st.integers(1, 2**31 - 1)))
def test_difference_cover_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_passage_query_matches_brute_force(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(medium_dir, "documents")]
    result = sorted(map(tuple, queries.repeated_passages(spark, medium_dir).collect()))
    assert result == run_sql(medium_dir, queries.REPEATED_PASSAGES_SQL)
    assert result == [
        (doc_id, size, num_removed, brute_force.sha256(deduplicated))
        for doc_id, size, num_removed, _, deduplicated in sorted(
            expected_words(rows, 13)
        )
    ]


def test_byte_string_query_matches_brute_force(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(medium_dir, "documents")]
    assert sorted(
        map(tuple, queries.repeated_byte_strings(spark, medium_dir).collect())
    ) == [
        (doc_id, size, num_removed, len(spans), brute_force.sha256(deduplicated))
        for doc_id, size, num_removed, spans, deduplicated in sorted(
            expected_bytes(rows, 50)
        )
    ]
