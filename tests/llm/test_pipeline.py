"""Test the output of each corpus pipeline stage. All insults and PII are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from kithnet.llm import pii, toxicity
from kithnet.llm.logistic import logit, sigmoid
from kithnet.llm.queries import multilingual_tokenizer
from kithnet.plans.staging import materialize
from tests.llm.corpora import (
    collect_and_check_columns,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    count_by_columns,
)

# Input columns whose names collide with the operators' output columns.
RESULT_COLUMNS = ["score", "predicted", "size", "copies", "epoch", "target", "decoded"]
TOKEN_COLUMNS = ["token_ids", "n_tokens", "lossless"]

LONG_TEXT_LENGTH = 40_000


def write_folder(spark, data_dir, rows: list[tuple]) -> str:
    rows_with_source = [
        (*row, [None, "a", "b"][i % 3], None) for i, row in enumerate(rows)
    ]
    docs = make_documents_df(spark, rows_with_source, "source string, n_chars bigint")
    docs = docs.selectExpr(
        "*", *(f"'own' AS {name}" for name in RESULT_COLUMNS + TOKEN_COLUMNS)
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.filter("doc_id BETWEEN 100 AND 299")
    labels.selectExpr("doc_id", "int(text LIKE '%idiot%') AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list[dict]]:
    rows = edge_case_rows() + [
        (n, generate_text(n, 60) + " idiot" * (n % 5 == 0)) for n in range(100, 300)
    ]
    rows += [
        (400, generate_text(400, 60) + " 1d10t"),
        (401, generate_text(401, 200)),
        (402, apply_random_edits(generate_text(401, 200), seed=1, edits=2)),
        (403, f"{generate_text(403, 30)} jo@example.com"),
        (404, f"{generate_text(404, LONG_TEXT_LENGTH)} 1d10t"),
        (405, f"{generate_text(405, LONG_TEXT_LENGTH)} jo@example.com"),
        # Differs from document 405 only in its second half.
        (
            406,
            f"{generate_text(405, LONG_TEXT_LENGTH // 2)} {generate_text(406, LONG_TEXT_LENGTH // 2)}",
        ),
        # Pairs 407/408 and 409/410 share exactly 80 and 79 of 100 shingles, respectively.
        (407, generate_text(407, 104)),
        (408, generate_text(407, 84)),
        (409, generate_text(409, 104)),
        (410, generate_text(409, 83)),
    ]
    data_dir = write_folder(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {"input": collect_and_check_columns(docs)}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        results[name] = collect_and_check_columns(docs)
        assert all(
            row[column] == "own" for row in results[name] for column in RESULT_COLUMNS
        )
    return results


def test_only_toxic_documents_are_dropped(stages):
    dropped = count_by_columns(stages["input"], "doc_id") - count_by_columns(
        stages["toxicity"], "doc_id"
    )
    assert dropped == {(doc_id,): 1 for doc_id in [*range(100, 300, 5), 400, 404]}


def test_deduplication_keeps_one_document_per_cluster(stages):
    dropped = count_by_columns(stages["toxicity"], "doc_id") - count_by_columns(
        stages["near_duplicates"], "doc_id"
    )
    assert dropped == {(5,): 1, (7,): 2, (402,): 1, (408,): 1, (2**63 - 1,): 1}


def test_only_pii_is_redacted(stages):
    redacted_rows = stages["personal_data"]
    changed = count_by_columns(redacted_rows, "doc_id", "text") - count_by_columns(
        stages["near_duplicates"], "doc_id", "text"
    )
    assert changed == {
        (n, f"{generate_text(n, size)} [EMAIL]"): 1
        for n, size in ((403, 30), (405, LONG_TEXT_LENGTH))
    }
    assert all(
        row["n_chars"] == len(row["text"])
        for row in redacted_rows
        if row["text"] is not None
    )


def test_small_sources_are_upsampled_up_to_three_epochs(stages):
    copies = count_by_columns(stages["source_mix"], "doc_id", "text")
    assert (
        copies.keys()
        <= count_by_columns(stages["personal_data"], "doc_id", "text").keys()
    )
    assert max(copies.values()) == 3


def test_tokenization_round_trips_mixed_documents(stages):
    decode = multilingual_tokenizer().decode
    decoded = [row | {"text": decode(row["token_ids"])} for row in stages["tokens"]]
    mixed = [row | {"text": row["text"] or ""} for row in stages["source_mix"]]
    assert count_by_columns(decoded, "doc_id", "text") == count_by_columns(
        mixed, "doc_id", "text"
    )
    assert all(row["lossless"] for row in decoded)


def test_input_columns_colliding_with_token_columns_are_suffixed(stages):
    assert all(
        row[f"{name}_"] == "own" for row in stages["tokens"] for name in TOKEN_COLUMNS
    )


def test_score_at_threshold_is_toxic(spark, tmp_path, monkeypatch):
    docs = make_documents_df(spark, [(1, "text")])
    data_dir = write_folder(spark, tmp_path, [])
    model = toxicity.fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "NULL AS toxic")
    )
    monkeypatch.setattr(toxicity, "fit_toxicity_model", lambda docs, labels: model)
    candidate_logits = logit(0.7) + np.arange(-8, 8) * 2.0**-53
    for margin, expected_count in ((0, 0), (-1e-9, 1)):
        model.weights[0] = (
            candidate_logits[sigmoid(candidate_logits) == 0.7][0] + margin
        )
        assert (
            corpus_pipeline.drop_toxic(spark, docs, data_dir).count() == expected_count
        )


@pytest.mark.parametrize(
    ("margin", "expected"), [(0, "at [ID_NUMBER]"), (-1e-9, "at 12345678")]
)
def test_span_at_threshold_is_redacted(spark, monkeypatch, margin, expected):
    docs = make_documents_df(spark, [(1, "at 12345678")])
    classifier = pii.fit_span_classifier(docs)
    classifier.weights[min(classifier.weights)] = margin - logit(pii.PRIOR)
    monkeypatch.setattr(pii, "fit_on_votes", lambda votes: classifier)
    assert (
        corpus_pipeline.redact_personal_data(spark, docs, "").first().text == expected
    )


def test_target_of_exactly_three_epochs_is_met(spark):
    # Weights 1, 2 and 3 split 60 words into targets of 10, 20 and 30, so "a" gets 0 copies and "c" gets 3.
    rows = [
        (1, generate_text(1, 30), "a"),
        (2, generate_text(2, 20), "b"),
        (3, generate_text(3, 10), "c"),
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, make_documents_df(spark, rows, "source string"), ""
    )
    assert count_by_columns(collect_and_check_columns(mixed_df), "doc_id") == {
        (2,): 1,
        (3,): 3,
    }


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).count() == 0
