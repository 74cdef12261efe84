"""Test that quality metrics match brute force and the likelihood ratio classifies unseen documents."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from statistics import mean

import pytest

from kithnet.llm import quality, queries
from tests.llm.brute_force import quality_metrics
from tests.llm.corpora import (
    collect_by_doc_id,
    collect_and_check_columns,
    make_documents_df,
    edge_case_rows,
    generate_text,
    table,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def get_metrics(row: dict) -> tuple:
    return tuple(row[name] for name in METRIC_COLUMNS)


def borderline_rows() -> list[tuple]:
    distinct_words = [f"w{n}" for n in range(42)]
    phrase = [f"p{n}" for n in range(9)]
    return [
        (20, " ".join(distinct_words[:19])),
        (21, " ".join(distinct_words[:20])),
        (22, " ".join(phrase + distinct_words + phrase)),
        (23, " ".join(phrase + distinct_words[1:] + phrase)),
        (24, "a <b>\n\n \na <b>\n \na <b> \na <b>\r\n#*$%&|"),
    ]


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + borderline_rows(), []], ids=["odd", "empty"]
)
def test_only_base_rules_apply_without_labels(spark, rows):
    docs = make_documents_df(spark, rows)
    labels = spark.createDataFrame([(None, 1), (4, None)], "doc_id bigint, quality int")
    result = collect_and_check_columns(
        quality.assess_quality(docs, quality.fit_quality_model(docs, labels))
    )
    assert len(result) == len(rows)
    for row in result:
        assert get_metrics(row) == quality_metrics(row["text"])
        assert row["kept"] != row["base_failed"]


def test_values_at_thresholds_pass_base_rules():
    failed = [quality_metrics(text)[-1] for _, text in borderline_rows()]
    assert failed == [True, False, False, True, True]


def test_out_of_distribution_text_is_rejected_at_any_length(spark):
    rows = [(n, generate_text(n, 200)) for n in range(200)]
    rows += [
        (200 + n, generate_text(n, 30 * 3 ** (n % 5), ["zq", "xx", "##"]))
        for n in range(20)
    ]
    rows += [(300, generate_text(300, 40)), (301, generate_text(301, 5000))]
    docs = make_documents_df(spark, rows)
    labels = spark.range(150).selectExpr("id AS doc_id", "1 AS quality")
    result = collect_by_doc_id(
        quality.assess_quality(docs, quality.fit_quality_model(docs, labels))
    )
    assert {doc_id for doc_id, row in result.items() if not row["kept"]} == set(
        range(200, 220)
    )


def test_log_ratios_and_filter_decisions_match_reference(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|#+", text)
        return tokens + [(a, b) if a != b else "stammer" for a, b in pairwise(tokens)]

    # With this few distinct n-grams and this many buckets, there are no hash collisions.
    texts = [
        generate_text(n, 15 + n, ["a", "b"] if n % 3 else ["a", "#"]) for n in range(40)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    raw_counts, trusted_counts = (
        Counter(g for text in corpus for g in extract_ngrams(text))
        for corpus in (texts, texts[1::3])
    )
    scale = trusted_counts.total() / raw_counts.total()
    expected = [
        mean(
            math.log((trusted_counts[ngram] + 5) / (scale * raw_counts[ngram] + 5))
            for ngram in extract_ngrams(text)
        )
        for text in texts
    ]
    ratios = quality.fit_log_ratios(docs, docs.filter("doc_id % 3 = 1"), buckets=2**22)
    result = collect_by_doc_id(
        quality.assess_quality(docs, quality.QualityModel(ratios, mean(expected)))
    )
    for n, ratio in enumerate(expected):
        assert result[n]["log_ratio"] == pytest.approx(ratio)
        assert result[n]["kept"] == (
            ratio >= mean(expected) and not quality_metrics(texts[n])[-1]
        )


def test_held_out_labels_are_predicted(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    labels = queries.read_table(spark, medium_dir, "labels").filter("doc_id % 2 = 0")
    result = collect_by_doc_id(
        quality.assess_quality(docs, quality.fit_quality_model(docs, labels))
    )
    holdout_labels = [row for row in table(medium_dir, "labels") if row["doc_id"] % 2]
    labelled_rows = [(row["quality"], result[row["doc_id"]]) for row in holdout_labels]
    is_correct = [
        row["kept"] == label for label, row in labelled_rows if not row["base_failed"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_query_computes_metrics_for_every_document(spark, small_dir):
    result = collect_by_doc_id(queries.quality_verdicts(spark, small_dir))
    assert {doc_id: get_metrics(row) for doc_id, row in result.items()} == {
        row["doc_id"]: quality_metrics(row["text"])
        for row in table(small_dir, "documents")
    }
