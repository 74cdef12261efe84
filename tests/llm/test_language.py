"""Test the Kneser-Ney character models and language identification on held-out texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from kithnet.llm import language, queries
from kithnet.llm.kneser_ney import ALPHABET_SIZE
from tests.llm.brute_force import windows
from tests.llm.corpora import (
    collect_by_doc_id,
    collect_and_check_columns,
    make_documents_df,
    edge_case_rows,
    generate_text,
    table,
)

SYLLABLES = {
    "aa": "ba ce di fo gu".split(),
    "bb": "ab ec id of ug".split(),
    "cc": list("天地人山川"),
}


def reference_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def trigrams(text: str) -> list[tuple]:
    return windows(tuple(map(ord, f"\n\n{text.lower()}")), 3)


@pytest.mark.parametrize("per_shard", [10**6, 40])
def test_probabilities_match_reference_kneser_ney(spark, monkeypatch, per_shard):
    monkeypatch.setattr("kithnet.llm.shards.NUMBERS_PER_SHARD", per_shard)
    docs = make_documents_df(spark, [(1, generate_text(1, 150), "aa")], "lang string")
    model = language.fit_language_models(docs, order=3).models["aa"]
    counts = Counter(trigrams(generate_text(1, 150)))
    query_ngrams = windows(tuple((generate_text(2, 30) + " qq ba").encode()), 3)
    expected = [reference_probability(counts, ngram) for ngram in query_ngrams]
    assert model.probabilities(np.array(query_ngrams, np.uint32)) == pytest.approx(
        expected
    )

    all_continuations = np.full((ALPHABET_SIZE, 3), list(b"ba "), np.uint32)
    all_continuations[:, 2] = np.arange(ALPHABET_SIZE)
    assert model.probabilities(all_continuations).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(300)
    ]
    rows += [(None, None, "aa"), (1, "", "dd"), (2, "unlabelled", None)]
    return language.fit_language_models(make_documents_df(spark, rows, "lang string"))


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, models):
    rows = [
        (n, generate_text(-n, 25, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(1, 21)
    ]
    rows.append((0, "Совсем другой язык, которого модели не видели.", None))
    docs = make_documents_df(spark, rows, "lang string")
    *known_rows, unknown_row = collect_and_check_columns(
        language.identify_languages(docs, models)
    )
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.9 for row in known_rows
    )
    assert sum(row["rejected"] for row in known_rows) <= 3
    assert unknown_row["rejected"] and unknown_row["lang_pred"] in SYLLABLES


def test_only_texts_without_letters_are_undetermined(spark, models):
    rows = edge_case_rows() + [(20, "12 + ² = 🙂"), (21, "İ")]
    result = collect_and_check_columns(
        language.identify_languages(make_documents_df(spark, rows), models)
    )
    assert len(result) == len(rows)
    for row in result:
        assert (row["lang_pred"] in SYLLABLES) == any(
            map(str.isalpha, row["text"] or "")
        )
        assert 0 < row["score"] <= 1 or (row["lang_pred"], row["score"]) == ("und", 0)


def test_sharded_models_match_unsharded_models(spark, monkeypatch):
    rows = [
        (n, generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(150)
    ]
    docs = make_documents_df(
        spark, rows + [(0, "Совсем другой язык", None), (1, "", None)], "lang string"
    )
    unsharded = language.fit_language_models(docs)
    monkeypatch.setattr("kithnet.llm.shards.NUMBERS_PER_SHARD", 200)
    sharded = language.fit_language_models(docs)
    assert sharded.calibration == unsharded.calibration != language.Calibration()
    expected = collect_and_check_columns(language.identify_languages(docs, unsharded))
    assert (
        collect_and_check_columns(language.identify_languages(docs, sharded))
        == expected
    )


def test_tiny_corpus_predictions_match_reference_and_reject_unknown_language(spark):
    train_texts = {
        lang: generate_text(7, 60, syllables) for lang, syllables in SYLLABLES.items()
    }
    docs = make_documents_df(
        spark, [(1, text, lang) for lang, text in train_texts.items()], "lang string"
    )
    models = language.fit_language_models(docs, order=3)
    query_texts = [
        "Bace abec",
        "ba",
        "ofug id",
        "天 ba ec",
        train_texts["cc"],
        "Совсем другой язык " * 5,
    ]
    result = collect_and_check_columns(
        language.identify_languages(
            make_documents_df(spark, enumerate(query_texts)), models
        )
    )
    for row in result:
        ngrams, entropies = trigrams(row["text"]), {}
        for lang, text in train_texts.items():
            probabilities = [
                reference_probability(Counter(trigrams(text)), ngram)
                for ngram in ngrams
            ]
            entropies[lang] = -sum(map(math.log2, probabilities)) / len(ngrams)
        best_lang, length_scale = min(entropies, key=entropies.get), math.sqrt(
            1 + 100 / len(ngrams)
        )
        margins = (
            models.calibration.sharpness * (entropy - entropies[best_lang])
            for entropy in entropies.values()
        )
        score = 1 / sum(math.exp(-margin / length_scale) for margin in margins)
        assert (row["score"], row["cross_entropy"]) == pytest.approx(
            (score, entropies[best_lang])
        )
        assert row["lang_pred"] == best_lang
    baseline_entropy = models.calibration.usual_entropy
    unknown_row = result[-1]
    assert (
        unknown_row["cross_entropy"]
        > max(baseline_entropy.values()) + 2 * models.calibration.max_excess
    )
    assert unknown_row["rejected"] and not result[-2]["rejected"]


def test_tie_predicts_first_language_and_is_rejected(spark):
    docs = make_documents_df(
        spark, [(1, "same words", "y"), (2, "same words", "x")], "lang string"
    )
    result = collect_and_check_columns(
        language.identify_languages(docs, language.fit_language_models(docs))
    )
    assert {(r["lang_pred"], r["score"], r["rejected"]) for r in result} == {
        ("x", 0.5, True)
    }


def test_models_fit_on_empty_table_predict_undetermined(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    models = language.fit_language_models(empty_df)
    assert (
        collect_and_check_columns(language.identify_languages(empty_df, models)) == []
    )
    (row,) = collect_and_check_columns(
        language.identify_languages(make_documents_df(spark, [(1, "text")]), models)
    )
    assert row["lang_pred"] == "und"


def test_query_identifies_held_out_documents(spark, medium_dir):
    result = collect_by_doc_id(queries.language_predictions(spark, medium_dir))
    labels = {row["doc_id"]: row["lang"] for row in table(medium_dir, "documents")}
    holdout_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert result.keys() == labels.keys()
    assert {doc_id for doc_id, row in result.items() if row["held_out"]} == holdout_ids
    assert (
        np.mean(
            [result[doc_id]["lang_pred"] == labels[doc_id] for doc_id in holdout_ids]
        )
        >= 0.99
    )
