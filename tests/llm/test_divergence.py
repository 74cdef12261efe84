"""Test that prefix refinement keeps exactly the frequent terms and audits match brute force."""

from __future__ import annotations

from collections import Counter

import pytest

from kithnet.llm import divergence, iceberg, queries
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    run_sql,
    table,
)

GROUP_COLUMNS_SCHEMA = "lang string, source string"


def mixed_rows() -> list[tuple]:
    edge_case_text = f"Abcd abcdefgh abcdefghI aÉé字🙂 don't_x9y {'long' * 20}"
    rows = [
        (n, f"{generate_text(n, 80)} {edge_case_text}{'ab'[n % 2]}")
        for n in range(20, 90)
    ] + edge_case_rows()
    sources = [None, "", "web", "\U00010000", "￿"]
    rows = [
        (*row, [None, "en", ""][i % 3], sources[i % 5]) for i, row in enumerate(rows)
    ]
    rows += [
        (95, "12 34", "en", "digits"),
        (96, "few", "xx", "a"),
        (97, None, "xx", "b"),
    ]
    return rows + [(98, "1", "no terms", "a")]


def test_each_level_keeps_prefixes_meeting_min_document_frequency(spark):
    rows = mixed_rows()[:70]
    term_counts = iceberg.count_terms_per_chunk(
        make_documents_df(spark, rows, GROUP_COLUMNS_SCHEMA)
    )
    levels, complete_terms = list(iceberg.iter_frequent_prefixes(term_counts, 4)), set()
    assert len(levels) == 6
    for level, frequent_prefixes in enumerate(levels):
        prefix_length = iceberg.FIRST_PREFIX_BYTES << level
        doc_freq = Counter(
            (lang or "", prefix)
            for _, text, lang, _ in rows
            for prefix in {
                term.encode()[:prefix_length]
                for term in brute_force.extract_terms(text)
            }
        )
        expected = {
            key: n
            for key, n in doc_freq.items()
            if n >= 4 and key not in complete_terms
        }
        complete_terms |= {key for key in expected if len(key[1]) < prefix_length}
        assert collect_sorted_rows(frequent_prefixes) == sorted(
            (*k, n, k in complete_terms) for k, n in expected.items()
        )


@pytest.mark.parametrize("rows", [mixed_rows(), []], ids=["odd", "empty"])
def test_audit_matches_brute_force_across_tiles_and_slices(skewed, monkeypatch, rows):
    monkeypatch.setattr(divergence, "_SOURCES_PER_TILE", 2)
    monkeypatch.setattr(divergence, "_TERMS_PER_SLICE", 10)
    docs = make_documents_df(skewed, rows, GROUP_COLUMNS_SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS count"
    )
    result = divergence.audit_sources(docs, min_documents=3, smoothing=2, k=7)
    assert collect_sorted_rows(result) == brute_force.source_audit(
        [row[1:] for row in rows], 3, 2, 7
    )


def test_shares_are_exact_beyond_64_bits(spark):
    high_count, low_count = 10**17, 10**12 + 1
    rows = [("x", "s", b"a", high_count), ("x", "s", b"b", low_count)]
    counts_df = spark.createDataFrame(
        rows, f"{GROUP_COLUMNS_SCHEMA}, term binary, count bigint"
    )
    shares_df = divergence.profile_sources(counts_df, counts_df).shares.select("share")
    expected = [
        (1 + 10**9 * (n + 5) // (high_count + low_count + 10),)
        for n in (low_count, high_count)
    ]
    assert collect_sorted_rows(shares_df) == expected


def test_query_matches_brute_force_and_sql(spark, medium_dir):
    rows = [
        (row["text"], row["lang"], row["source"])
        for row in table(medium_dir, "documents")
    ]
    result = queries.source_divergence(spark, medium_dir)
    assert result.dtypes[3:] == [
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    actual = collect_sorted_rows(result)
    assert actual == brute_force.source_audit(rows, 30, 5, 50)
    assert actual == run_sql(medium_dir, queries.SOURCE_DIVERGENCE_SQL)
