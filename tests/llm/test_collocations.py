"""Test that phrase counts are exact under hash collisions and collocations match brute force."""

from __future__ import annotations

import numpy as np
import pytest

from kithnet.llm import collocations, phrases, queries, tasks
from tests.helpers import collect_sorted_rows, new_session
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    run_sql,
    table,
)


def mixed_rows() -> list[tuple]:
    rows = [
        (n, generate_text(n, 60, ["ba", "É", "字"]).replace("baba ", ". "))
        for n in range(20, 80)
    ]
    rows += [
        (90, "New  York\tCity, NEW YORK; new\nyork? x\xa0y z \U00010000 b ￿ b. " * 4)
    ]
    return [
        (*row, [None, "und", "en", ""][i % 4])
        for i, row in enumerate(rows + edge_case_rows())
    ]


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(2**64, size=50, dtype=np.uint64)
    for width in (1, 3, 7):
        expected = [
            sum(int(value) * phrases._HASH_BASE**i for i, value in enumerate(window))
            % 2**64
            for window in brute_force.windows(values, width)
        ]
        actual = phrases.RollingHasher(values).hashes(np.arange(len(expected)), width)
        assert actual.tolist() == expected


@pytest.mark.parametrize("bits", [64, 9, 1])
def test_counts_are_exact_with_hash_collisions_and_small_batches(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(tasks, "PORTION_BYTES", 1)
    session = new_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = mixed_rows()[:61]
    counts = phrases.count_phrases(
        make_documents_df(session, rows, "lang string"), 3, 4, bits
    )
    assert collect_sorted_rows(counts.phrases) == sorted(
        (lang, " ".join(phrase), len(phrase), count)
        for lang, lang_counts in brute_force.phrase_counts(
            [row[1:] for row in rows], 3
        ).items()
        for phrase, count in lang_counts.items()
        if count >= 4
    )


@pytest.mark.parametrize(
    "rows",
    [mixed_rows(), [(1, "a b", "en"), (2, "?", "de")], []],
    ids=["odd", "all rare", "empty"],
)
def test_collocations_match_brute_force(skewed, rows):
    docs = make_documents_df(skewed, rows, "lang string").selectExpr(
        "*", "1 AS block", "2 AS phrase"
    )
    result = collocations.mine_collocations(docs, max_words=4, min_count=3, k=40)
    assert collect_sorted_rows(result) == brute_force.collocations(
        [row[1:] for row in rows], 4, 3, 40
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    scale = 10**15
    freq = {
        "a": 7 * scale,
        "b": 9 * scale,
        "c": 7 * scale + 1,
        "a b": 2 * scale + 1,
        "b c": 2 * scale,
    }
    rows = [
        ("x", phrase, len(phrase.split()), n)
        for phrase, n in (freq | {"a b c": scale}).items()
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, width int, count bigint"
    )
    assert collect_sorted_rows(
        collocations.score_phrases(phrases.PhraseCounts(counts_df, counts_df))
    ) == [
        (
            "x",
            "a b",
            freq["a b"],
            freq["a"],
            freq["b"],
            10**6 * freq["a b"] ** 2 // (freq["a"] * freq["b"]),
        ),
        ("x", "a b c", scale, freq["a"], freq["b c"], 71428),
    ]


def test_query_matches_brute_force_and_sql(spark, medium_dir):
    rows = [(row["text"], row["lang"]) for row in table(medium_dir, "documents")]
    result = queries.top_collocations(spark, medium_dir)
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    actual = collect_sorted_rows(result)
    assert actual == brute_force.collocations(rows, 3, 10, 2000)
    assert actual == run_sql(medium_dir, queries.TOP_COLLOCATIONS_SQL)
