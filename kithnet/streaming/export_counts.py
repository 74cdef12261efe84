"""Incremental mutual-friend counts over a stream of friend-list export files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithnet.operators.graph import ENTRY_KEY, PAIR_KEY, edges
from kithnet.operators.incremental import grown_list_counts
from kithnet.sources.exports import InputStager
from kithnet.sources.merged_table import MergedTable
from kithnet.streaming.feeds import start_foreach_batch

_ADJACENCY_SCHEMA = "user_id bigint, friends array<bigint>"
_ENTRIES_SCHEMA = "user_id bigint, friend_id bigint"


def start_mutual_counts(
    lines: DataFrame, state_path: str, **options: Any
) -> StreamingQuery:
    """Maintain each pair's mutual-friend count; new lines can add pairs or increase counts.

    Lines with an unparseable id are written to the rejected lines table.
    """
    spark = lines.sparkSession
    counts = _counts_table(spark, state_path)
    rejected = _rejected_lines_table(spark, state_path)
    adjacency = MergedTable(
        spark, f"{state_path}/lists", _ADJACENCY_SCHEMA, sorted_by=["user_id"]
    )
    reverse_index = MergedTable(
        spark, f"{state_path}/listers", _ENTRIES_SCHEMA, sorted_by=ENTRY_KEY[::-1]
    )

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        stager = InputStager(spark)
        valid_df = stager.adjacency_of(batch_df)
        rejected.merge(batch_number, lambda: stager.rejected["adjacency"])
        adjacency.merge(batch_number, lambda: valid_df)
        reverse_index.merge(batch_number, lambda: edges(valid_df))
        counts.merge(
            batch_number,
            lambda: grown_list_counts(adjacency.read(), valid_df, reverse_index.read()),
        )

    return start_foreach_batch(lines, state_path, process_batch, **options)


def read_mutual_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Return ``(user_a, user_b, mutual_count)`` over all lines processed so far."""
    return _counts_table(spark, state_path).read()


def read_rejected_lines(spark: SparkSession, state_path: str) -> DataFrame:
    """Return the lines rejected so far as ``(file_name, reason, line_text)``."""
    return _rejected_lines_table(spark, state_path).read()


def _counts_table(spark: SparkSession, state_path: str) -> MergedTable:
    schema = "user_a bigint, user_b bigint, mutual_count bigint"
    return MergedTable(spark, f"{state_path}/counts", schema, PAIR_KEY)


def _rejected_lines_table(spark: SparkSession, state_path: str) -> MergedTable:
    schema = "file_name string, reason string, line_text string"
    return MergedTable(spark, f"{state_path}/rejected", schema)
