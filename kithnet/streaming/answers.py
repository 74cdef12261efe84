"""Answer a stream of requests for the mutual friends of two users."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithnet.functions.lists import format_profile_list
from kithnet.operators.graph import FriendGraph
from kithnet.operators.requests import VALID_REQUEST_SQL, request_answers
from kithnet.sources.dataset import SCHEMAS
from kithnet.sources.merged_table import MergedTable
from kithnet.streaming.feeds import deduplicate_stream, start_foreach_batch


def start_request_answers(
    requests: DataFrame,
    state_path: str,
    graph: FriendGraph,
    profiles: DataFrame,
    **options: Any,
) -> StreamingQuery:
    """Answer each distinct request once, using the static ``graph`` and ``profiles``.

    Requests that don't specify two distinct users are written to the rejected requests table.
    """
    spark, graph = requests.sparkSession, graph.saved()
    answers = _answers_table(spark, state_path)
    rejected = _rejected_requests_table(spark, state_path)

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        def build_answers() -> DataFrame:
            answers_df = request_answers(graph, profiles, batch_df)
            return answers_df.withColumn(
                "mutual_profiles", format_profile_list("mutual_profiles")
            )

        rejected.merge(
            batch_number, lambda: batch_df.filter(f"NOT {VALID_REQUEST_SQL}")
        )
        answers.merge(batch_number, build_answers)

    return start_foreach_batch(
        deduplicate_stream(requests), state_path, process_batch, **options
    )


def read_request_answers(spark: SparkSession, state_path: str) -> DataFrame:
    """Return the answers written so far as ``(request_id, mutual_count, mutual_profiles)``."""
    return _answers_table(spark, state_path).read()


def read_rejected_requests(spark: SparkSession, state_path: str) -> DataFrame:
    """Return the requests rejected so far."""
    return _rejected_requests_table(spark, state_path).read()


def _answers_table(spark: SparkSession, state_path: str) -> MergedTable:
    schema = "request_id bigint, mutual_count bigint, mutual_profiles string"
    return MergedTable(spark, f"{state_path}/answers", schema)


def _rejected_requests_table(spark: SparkSession, state_path: str) -> MergedTable:
    return MergedTable(spark, f"{state_path}/unanswerable", SCHEMAS["pair_requests"])
