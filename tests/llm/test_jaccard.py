"""Test that the Jaccard join has no false negatives or false positives for any boundary."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from kithnet.llm import crowds, jaccard, queries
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


def expected_groups(rows: list[tuple], width: int, threshold: str) -> Counter:
    ids = {doc_id for doc_id, _ in rows} - {None}
    component_ids = brute_force.components(
        ids, brute_force.similar_pairs(rows, width, threshold)
    )
    return Counter(
        (
            (doc_id, len(brute_force.shingle_set(text, width)), component_ids[doc_id])
            if doc_id is not None
            else (None, None, None)
        )
        for doc_id, text in rows
    )


def actual_groups(result) -> Counter:
    return count_by_columns(
        collect_and_check_columns(result), "doc_id", "n_shingles", "component_id"
    )


def near_duplicate_rows() -> list[tuple]:
    """Build a large cluster near the threshold, a chain of cumulative edits and small clusters."""
    texts = [
        apply_random_edits(generate_text(1, 120), seed, edits=seed % 6)
        for seed in range(90)
    ]
    chain_text = generate_text(2, 100)
    for seed in range(25):
        texts.append(chain_text := apply_random_edits(chain_text, seed, edits=2))
    for seed in range(30):
        texts += [
            apply_random_edits(
                generate_text(100 + seed, 10 + 6 * seed), n_edits, edits=n_edits
            )
            for n_edits in range(3)
        ]
    return list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


def small_set_rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        (n, " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))))
        for n in range(150)
    ]


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + near_duplicate_rows(), []], ids=["odd", "empty"]
)
def test_clusters_match_brute_force(skewed, rows):
    result = jaccard.cluster_near_duplicates(make_documents_df(skewed, rows), 4, 0.85)
    assert actual_groups(result) == expected_groups(rows, 4, "0.85")


@pytest.mark.parametrize(
    "boundary", [0, 3, 64], ids=["all scan", "mixed", "all enumerate"]
)
def test_finds_all_similar_pairs_for_any_boundary(spark, boundary):
    rows = small_set_rows()
    pairs, members = jaccard.find_similar_pairs(
        make_documents_df(spark, rows), 1, 0.5, boundary
    )
    representative = dict(members.collect())
    expected = {
        tuple(sorted((representative[doc_a], representative[doc_b])))
        for doc_a, doc_b in brute_force.similar_pairs(rows, 1, "0.5")
        if representative[doc_a] != representative[doc_b]
    }
    actual = pairs.collect()
    assert sorted((row.doc_a, row.doc_b) for row in actual) == sorted(expected)
    assert min(row.jaccard for row in actual) == 0.5


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs in each verification step."""
    counts = []
    original_verify = jaccard._SetSimilarityJoin._verified

    def count_and_verify(join, candidates):
        counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard._SetSimilarityJoin, "_verified", count_and_verify)
    return counts


def product_page_rows(fields: np.ndarray) -> list[tuple]:
    """Build one document per row of ``fields`` by filling in a shared 200-word template."""
    parts = [
        generate_text(i, 200 // fields.shape[1] - 1).split(" ", 5)
        for i in range(fields.shape[1])
    ]
    template = " ".join(" ".join([*part[:5], "value{}", part[5]]) for part in parts)
    return [(n, template.format(*values)) for n, values in enumerate(fields)]


def test_templated_pages_cluster_exactly_with_near_linear_cost(
    spark, verified, monkeypatch
):
    candidate_dfs = []
    original_meetings = crowds.meetings
    monkeypatch.setattr(
        crowds,
        "meetings",
        lambda *args: candidate_dfs.append(original_meetings(*args))
        or candidate_dfs[-1],
    )
    costs = []
    for size in (1000, 4000):
        fields = np.random.default_rng(0).integers(8, size=(size, 10), dtype=np.int8)
        docs = make_documents_df(spark, product_page_rows(fields))
        result = collect_and_check_columns(
            jaccard.cluster_near_duplicates(docs, 4, 0.85)
        )
        # Each differing field changes 4 of 197 shingles, so a match differs in at most 3 fields.
        edges = np.argwhere(sum(column[:, None] != column for column in fields.T) <= 3)
        expected = brute_force.components(
            set(range(size)), set(map(tuple, edges.tolist()))
        )
        assert {row["doc_id"]: row["component_id"] for row in result} == expected
        assert verified[-1] <= size + 10 * (len(edges) - size) / 2
        costs.append((sum(verified[-2:]), candidate_dfs[-1].count()))
    assert all(
        large_cost <= 2.5**2 * small_cost
        for step in pairwise(costs)
        for small_cost, large_cost in zip(*step)
    )


@pytest.mark.parametrize(
    "pairs_per_entry", [0, 8], ids=["split deeply", "split by cost"]
)
def test_finds_all_similar_pairs_in_variable_length_templated_pages(
    skewed, monkeypatch, pairs_per_entry
):
    monkeypatch.setattr(crowds, "_PAIRS_PER_ENTRY", pairs_per_entry)
    pages = product_page_rows(
        np.unique(np.random.default_rng(1).integers(3, size=(200, 10)), axis=0)
    )
    rows = [
        (n, apply_random_edits(text, n, edits=n % 50 == 0) + " more" * (n % 4))
        for n, text in pages
    ]
    pairs, _ = jaccard.find_similar_pairs(make_documents_df(skewed, rows), 4, 0.85)
    assert sorted(row[:2] for row in pairs.collect()) == sorted(
        brute_force.similar_pairs(rows, 4, "0.85")
    )


def test_verification_cost_is_linear_for_large_near_duplicate_cluster(spark, verified):
    rows = [
        (n, apply_random_edits(generate_text(1, 200), n, edits=1)) for n in range(1500)
    ]
    result = collect_and_check_columns(
        jaccard.cluster_near_duplicates(make_documents_df(spark, rows))
    )
    assert {row["component_id"] for row in result} == {0}
    assert sum(verified) < 5 * len(rows)


def test_choose_boundary_minimises_total_cost():
    assert jaccard.choose_boundary({}) == 0
    assert jaccard.choose_boundary({2: (9, 1), 3: (9, 2)}) == 0
    assert (
        jaccard.choose_boundary({2: (1, 5), 3: (7, 5), 4: (6, 50), 9: (400, 60)}) == 4
    )


def test_query_matches_brute_force_and_sql(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(medium_dir, "documents")]
    actual = Counter(
        map(tuple, queries.near_duplicate_groups(spark, medium_dir).collect())
    )
    assert actual == expected_groups(rows, 4, "0.85")
    assert actual == Counter(run_sql(medium_dir, queries.NEAR_DUPLICATE_GROUPS_SQL))
