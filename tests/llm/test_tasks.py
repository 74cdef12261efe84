"""Test the CLI and the helpers shared by all corpus operators."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from kithnet.llm import tasks, texts
from kithnet.llm.__main__ import main
from tests.llm import brute_force


@given(st.lists(st.none() | st.text("ab\x00é \n\x1c", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_are_equal(values):
    tokenized = texts.words(pa.array(["skipped", *values], pa.string()).slice(1))
    expected = [brute_force.words(value) for value in values]
    spans = zip(tokenized.starts, tokenized.ends)
    words = [tokenized.data[start:end].tobytes().decode() for start, end in spans]
    assert [
        tuple(words[start:end]) for start, end in pairwise(tokenized.bounds)
    ] == expected
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


@given(st.lists(st.none() | st.text("a", max_size=30)))
def test_chunks_preserve_rows_and_exceed_limit_by_at_most_one_text(values):
    batch = pa.record_batch({"text": pa.array(values, pa.string())})
    chunks = [
        chunk["text"].to_pylist() for chunk in tasks.iter_chunks([batch], "text", 10)
    ]
    assert sum(chunks, []) == values
    assert all(len("".join(filter(None, chunk[:-1]))) <= 10 for chunk in chunks)


def test_other_columns_pass_through_regardless_of_name_or_type(spark):
    input_df = spark.sql(
        "SELECT 'abc' AS TEXT, 1 AS twice, 2.5 AS twice, timestamp'2020-01-01' AS `a.b`,"
        " map(1, array(2)) AS `0`, NULL AS nothing, 'replaced' AS N"
    )
    result = tasks.add_computed_columns(
        input_df, lambda column: [list(map(len, texts.to_strings(column)))], "n int"
    )
    assert result.dtypes == [*input_df.dtypes[:-1], ("n", "int")]
    assert tuple(result.first()) == (*input_df.first()[:-1], 3)


def test_cli_writes_query_output(spark, small_dir, tmp_path):
    main(["personal-data", small_dir, f"{tmp_path}/out"])
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/out").count() == docs.count()
