"""Test that mix targets match reference water-filling and are met regardless of partitioning."""

from __future__ import annotations

from collections import Counter

import pytest

from kithnet.llm import mixing, queries
from tests.llm.brute_force import water_filling_targets, words
from tests.llm.corpora import (
    collect_and_check_columns,
    make_documents_df,
    edge_case_rows,
    table,
    count_by_columns,
)


def assert_valid_mixture(
    rows: list[dict], weights: dict, share: float = 1, max_epochs: float = 3
) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for (source, _, size), n in count_by_columns(
        rows, "source", "doc_id", "size"
    ).items():
        max_doc_sizes[source] = max(max_doc_sizes[source], n * size)
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = water_filling_targets(
        source_sizes, weights, share * source_sizes.total(), max_epochs
    )
    for row in rows:
        source = row["source"]
        assert row["source_size"] == source_sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] == row["copies"] * row["size"] <= max_epochs * row["size"]
        assert abs(row["copies"] - targets[source] / max(source_sizes[source], 1)) < 1
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max_doc_sizes[source] / 2 + 1e-6
        )


def cyclic_weights(sources: set) -> dict:
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}


def skewed_rows() -> list[tuple]:
    """Return rows skewed toward one source, where capping the smallest pushes the next over its cap."""
    counts = {
        "hot": 20_000,
        "Z": 10,
        "": 1500,
        "é": 2300,
        "🙂": 3000,
        "\ufffd": 40,
        None: 2500,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(n, "w " * (1 + n % 7), source) for n, source in enumerate(sources)]


@pytest.mark.parametrize(
    "rows",
    [
        skewed_rows(),
        [(*row, [None, "a", "b"][len(row[1] or "") % 3]) for row in edge_case_rows()],
        [],
    ],
    ids=["skewed", "odd", "empty"],
)
def test_mix_meets_water_filling_targets(skewed, rows):
    docs = make_documents_df(
        skewed, rows + [(0, None, "wordless")] * bool(rows), "source string"
    )
    result = collect_and_check_columns(
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    )
    assert len(result) == len(rows) + bool(rows)
    assert all(row["size"] == len(words(row["text"])) for row in result)
    assert_valid_mixture(result, cyclic_weights({row["source"] for row in result}))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_manifest_matches_plan_without_rescanning_text(spark, rows):
    rows_with_source = [(*row, [None, "a", "b"][len(row[1] or "") % 3]) for row in rows]
    docs = make_documents_df(spark, rows_with_source, "source string")
    options = {"weights": mixing.assign_cyclic_weights(docs), "share": 0.7, "seed": 5}
    manifest_df = mixing.build_mix_manifest(docs, **options)
    assert "regexp" not in manifest_df._jdf.queryExecution().optimizedPlan().toString()
    expected = count_by_columns(
        collect_and_check_columns(mixing.plan_mix(docs, **options)),
        *manifest_df.columns,
    )
    assert (
        count_by_columns(manifest_df.toArrow().to_pylist(), *manifest_df.columns)
        == expected
    )


def test_unreachable_total_caps_weighted_sources_at_max_epochs(spark):
    docs = make_documents_df(
        spark, [(n, "a b", "xyz"[n % 3]) for n in range(9)], "source string"
    )
    weights = spark.createDataFrame(
        [("x", 5.0), ("y", 1.0), ("gone", 9.0)], ["source", "weight"]
    )
    plan_df = mixing.plan_mix(docs, weights, share=10, max_epochs=2)
    assert count_by_columns(
        collect_and_check_columns(mixing.repeat_documents(plan_df)), "source", "epoch"
    ) == {(source, epoch): 3 for source in "xy" for epoch in (1, 2)}


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents_df(
        spark, [(n, "a b c", "s") for n in range(200)], "source string"
    )
    weights = mixing.assign_cyclic_weights(docs)

    def sample(df, seed):
        return count_by_columns(
            collect_and_check_columns(mixing.plan_mix(df, weights, 0.5, seed=seed)),
            "doc_id",
            "copies",
        )

    assert sample(docs.repartition(5), 0) == sample(docs, 0) != sample(docs, 1)


def test_query_mixes_all_documents_without_python_udfs(spark, medium_dir):
    result = queries.source_mix(spark, medium_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    rows = result.toArrow().to_pylist()
    docs = table(medium_dir, "documents")
    expected_sizes = Counter((doc["doc_id"], len(words(doc["text"]))) for doc in docs)
    assert count_by_columns(rows, "doc_id", "size") == expected_sizes
    assert_valid_mixture(rows, cyclic_weights({doc["source"] for doc in docs}))
