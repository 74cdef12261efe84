"""Test deobfuscation and detection of obfuscated insults. All texts and obfuscations are synthetic."""

from __future__ import annotations

import math
import re
import time
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithnet.llm import deobfuscation, queries, texts, toxicity, viterbi
from tests.llm.corpora import (
    collect_by_doc_id,
    collect_and_check_columns,
    make_documents_df,
    edge_case_rows,
    generate_text,
    table,
)

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "10$3r": "loser",
    "W0RTHLE$$": "worthless",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l-0-s-3-r": "loser",
    "idiiiiiiot": "idiot",
    "stuupid": "stupid",
    "worthlesssss": "worthless",
    "stuuupid": "stupid",
    "lоsеr": "loser",
    "a l o s e r!": "a loser!",
}


def training_text(n: int) -> str:
    phrase = INSULTS[n // 5 % 4] if n % 5 == 0 else "good book"
    return f"{generate_text(n, 30)} a {phrase} {generate_text(-n, 10 * (n % 7))}"


@pytest.fixture(scope="module")
def model(spark):
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    docs = make_documents_df(spark, [(n, training_text(n)) for n in range(400)])
    return toxicity.fit_toxicity_model(docs, labels)


def reference_terms(text: str) -> list[tuple[tuple | str, int]]:
    """Return distinct unigrams and bigrams, plus each word's stems, with their first word positions."""
    words = re.findall("[a-z0-9]+", text)
    first_positions = {}
    for ngram_size in (1, 2):
        for position in range(len(words) - ngram_size + 1):
            first_positions.setdefault(
                tuple(words[position : position + ngram_size]), position
            )
    stems = [
        (word[:n], first_positions[word,])
        for word in set(words)
        for n in range(4, min(len(word), 8))
    ]
    return [*first_positions.items(), *stems]


def reference_score(
    text: str, toxic_counts: Counter, clean_counts: Counter, weights: np.ndarray
) -> float:
    evidence_by_position = Counter()
    max_term_score = 0
    for term, position in reference_terms(text):
        ratio = (toxic_counts[term] / 80 + 2 / 400) / (
            clean_counts[term] / 320 + 2 / 400
        )
        if (
            toxic_counts[term] >= 2
            and (evidence := math.log(ratio) - 3 / math.sqrt(toxic_counts[term])) > 0
        ):
            evidence_by_position[position] = max(
                evidence_by_position[position], evidence
            )
            excess_count = toxic_counts[term] - (clean_counts[term] + 1) * 80 / 320
            if isinstance(term, tuple):
                max_term_score = max(
                    max_term_score,
                    excess_count / (toxic_counts[term] + clean_counts[term] + 8),
                )
    length_norm = 1 + len(set(re.findall("[a-z0-9]+", text))) / 100
    density = (
        sum(max(evidence - 1, 0) for evidence in evidence_by_position.values())
        / length_norm
    )
    top_evidence = sorted([*evidence_by_position.values(), 0, 0, 0], reverse=True)[:3]
    margin = weights @ [1, math.log(length_norm), math.log1p(density), *top_evidence]
    return max(1 / (1 + math.exp(-margin)), max_term_score)


def test_scores_match_reference(model):
    toxic_counts, clean_counts = Counter(), Counter()
    for n, text in enumerate(
        model.deobfuscator.restore(list(map(training_text, range(400))))
    ):
        (clean_counts if n % 5 else toxic_counts).update(
            term for term, _ in reference_terms(text)
        )
    suffixes = [
        "",
        "idiot",
        "idiotic",
        "a loser stupid loser worthless idiot",
        "worthy losers",
    ]
    input_texts = [
        f"{generate_text(500 + n, 4**n)} {suffix}"
        for n in range(8)
        for suffix in suffixes
    ] + [""]
    expected = [
        reference_score(text, toxic_counts, clean_counts, model.weights)
        for text in input_texts
    ]
    assert model.scores(pa.array(input_texts)) == pytest.approx(expected)


def test_obfuscated_words_are_restored(model):
    restored = model.deobfuscator.restore(
        [f"ba {obfuscated} ce" for obfuscated in OBFUSCATIONS]
    )
    assert restored == [f"ba {original} ce" for original in OBFUSCATIONS.values()]


def test_plain_text_is_unchanged(model):
    plain_texts = [
        "a good book!!",
        "in 2024, 1 2 3 for $100",
        "ba | ce\n\ndi",
        "",
        "字 🙂",
        generate_text(9, 99),
    ]
    assert model.deobfuscator.restore(plain_texts) == plain_texts


def test_rare_spellings_are_learned_regardless_of_shard_count(spark, monkeypatch):
    docs = make_documents_df(
        spark,
        [(n, generate_text(n, 40)) for n in range(50)] + [(50, "sly slyly plywood")],
    )
    baseline = deobfuscation.fit_deobfuscator(docs)
    monkeypatch.setattr("kithnet.llm.shards.NUMBERS_PER_SHARD", 400)
    sharded = deobfuscation.fit_deobfuscator(docs)
    (row,) = collect_and_check_columns(
        deobfuscation.deobfuscate_texts(
            make_documents_df(spark, [(1, "s1y p1yw00d")]), sharded
        )
    )
    assert row["restored"] == "sly plywood"
    for text in ("plywood", "unseen", generate_text(99, 40)):
        assert sharded.cost(text) == baseline.cost(text)


@pytest.mark.parametrize(
    "part_length", [viterbi._PART_LENGTH, 1], ids=["short", "long"]
)
@settings(deadline=None, max_examples=40)
@given(
    stretches=st.lists(
        st.text("1do$ is", min_size=1, max_size=5), min_size=1, max_size=3
    )
)
def test_viterbi_finds_minimum_cost_path(model, part_length, stretches):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(viterbi, "_PART_LENGTH", part_length)
        results = deobfuscation.viterbi(stretches, model.deobfuscator.spelling)
    for segment, decoded in zip(stretches, results):
        lattice, costs = deobfuscation.build_lattice(texts.code_points(segment + "\n"))
        min_costs = {}
        for path in product(
            *(np.flatnonzero(np.isfinite(step_costs)) for step_costs in costs)
        ):
            path_indices = np.arange(len(path)), list(path)
            candidate = "".join(
                chr(code_point) for code_point in lattice[path_indices] if code_point
            )[:-1]
            min_costs[candidate] = min(
                costs[path_indices].sum(), min_costs.get(candidate, np.inf)
            )
        total_costs = {
            text: cost + model.deobfuscator.cost(text)
            for text, cost in min_costs.items()
        }
        assert total_costs[decoded] == pytest.approx(min(total_costs.values()))


@pytest.mark.parametrize(("unit", "end"), [("a", "a1d10t"), ("a b ", "a i d i o t")])
def test_megabyte_segment_is_fully_decoded_within_time_limit(model, unit, end):
    start = time.process_time()
    (restored,) = model.deobfuscator.restore([unit * (2**20 // len(unit)) + end])
    assert time.process_time() - start < 10
    assert restored.endswith("idiot")


def test_insult_is_restored_at_any_offset_in_long_segment(model):
    spaced_texts = [" ".join(f"{'ba' * n}idiot{'ce' * 30}") for n in range(20, 52)]
    assert all("idiot" in text for text in model.deobfuscator.restore(spaced_texts))


def test_chunked_decoding_matches_full_lattice_decoding(model, monkeypatch):
    obfuscations = ["1d10t", "stuuupid", "10$3r", "1", "0"] * 4
    segments = [
        generate_text(n, 3 * n + 1).replace(" ", word)
        for n, word in enumerate(obfuscations)
    ]
    segments += [
        "id" + "i" * 150 + "ot",
        "1d" + "1" * 90 + "0t",
        " ".join("bacest1pid" * 9),
    ]
    monkeypatch.setattr(viterbi, "_BLOCK_LENGTH", 7)
    chunked_results = model.deobfuscator.restore(segments)
    monkeypatch.setattr(viterbi, "_PART_LENGTH", 10**6)
    assert chunked_results == deobfuscation.viterbi(
        segments, model.deobfuscator.spelling
    )


def test_single_obfuscated_insult_flags_text_of_any_length(spark, model):
    rows = [
        (1, f"{generate_text(n, 50)} {obfuscated} ce")
        for n, obfuscated in enumerate(OBFUSCATIONS, 1000)
    ]
    rows += [(1, generate_text(2000, 50_000) + " 1d10t")] + [
        (0, generate_text(n, 50)) for n in range(3000, 3020)
    ]
    result = collect_and_check_columns(
        toxicity.score_toxicity(make_documents_df(spark, rows), model)
    )
    assert [row["predicted"] for row in result] == [label for label, _ in rows]


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    rows = edge_case_rows() + [(20, "1" * 50_000), (21, "a1" * 5000), (22, "a " * 5000)]
    result = collect_and_check_columns(
        toxicity.score_toxicity(make_documents_df(spark, rows), model)
    )
    assert len(result) == len(rows)
    assert all(0 <= row["score"] < 0.7 and row["predicted"] == 0 for row in result)


def test_model_trained_on_empty_tables_flags_nothing(spark):
    empty_df = make_documents_df(spark, [])
    model = toxicity.fit_toxicity_model(
        empty_df, empty_df.selectExpr("doc_id", "1 AS toxic")
    )
    assert collect_and_check_columns(toxicity.score_toxicity(empty_df, model)) == []
    (row,) = collect_and_check_columns(
        toxicity.score_toxicity(make_documents_df(spark, [(1, "1d10t")]), model)
    )
    assert (row["score"], row["predicted"]) == (0.5, 0)


def test_query_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        r["held_out"] == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, r in result.items()
    )
    labelled_rows = [
        (row["toxic"], result[row["doc_id"]]) for row in table(data_dir, "labels")
    ]
    y_true, y_pred = np.array(
        [(label, row["predicted"]) for label, row in labelled_rows if row["held_out"]]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9
    assert y_pred[y_true == 0].mean() <= 0.005
