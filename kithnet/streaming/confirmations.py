"""Detect confirmed friendships: friend links reciprocated within a time limit."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithnet.functions.dates import to_micros, period_number
from kithnet.functions.ids import ordered_pair
from kithnet.operators.graph import ENTRY_KEY, PAIR_KEY
from kithnet.plans.pruning import prune_by_keys
from kithnet.plans.skew import left_join_large_table
from kithnet.sources.merged_table import MergedTable
from kithnet.streaming.feeds import start_foreach_batch


def start_confirmed_friendships(
    links: DataFrame,
    state_path: str,
    max_gap: timedelta = timedelta(hours=168),
    **options: Any,
) -> StreamingQuery:
    """Record, for each pair, the earliest time a link was reciprocated within ``max_gap``.

    A recorded pair is updated only when a late-arriving row gives an earlier confirmation time.
    """
    table = _confirmed_table(links.sparkSession, state_path)

    def process_batch(batch_number: int, matches: DataFrame) -> None:
        def build_upserts() -> DataFrame:
            earliest = matches.groupBy(*PAIR_KEY).agg(
                F.expr("min(matched_at) AS matched_at")
            )
            return (
                left_join_large_table(
                    earliest, prune_by_keys(table.read(), matches, PAIR_KEY), PAIR_KEY
                )
                .filter("confirmed_at IS NULL OR matched_at < confirmed_at")
                .selectExpr(*PAIR_KEY, "matched_at AS confirmed_at")
            )

        table.merge(batch_number, build_upserts)

    return start_foreach_batch(
        find_first_matches(links, max_gap), state_path, process_batch, **options
    )


def read_confirmed_friendships(spark: SparkSession, state_path: str) -> DataFrame:
    """Return the friendships confirmed so far as ``(user_a, user_b, confirmed_at)``."""
    return _confirmed_table(spark, state_path).read()


def find_first_matches(links: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return each pair's first reciprocal match per period as ``(user_a, user_b, matched_at)``.

    Periods have length ``max_gap``. The first match is always completed by one direction's first
    row in the period, paired with either the opposite direction's first row in that period or its
    last row in the previous one. The state therefore needs only four timestamps per pair and
    period, whereas a self-join would produce every combination of repeated links.
    """
    timestamps = (
        links.filter("user_id <> friend_id AND listed_at IS NOT NULL")
        .withColumn("own", period_number("listed_at", max_gap))
        .selectExpr(
            "*",
            "if(user_id < friend_id, unix_micros(listed_at), NULL) AS by_a",
            "if(user_id > friend_id, unix_micros(listed_at), NULL) AS by_b",
            "stack(2, own, own + 1) AS period",
        )
        .groupBy(*ordered_pair(*ENTRY_KEY), "period")
        .agg(
            *(
                F.expr(f"min(if(own = period, by_{side}, NULL)) AS first_{side}")
                for side in "ab"
            ),
            *(
                F.expr(f"max(if(own < period, by_{side}, NULL)) AS before_{side}")
                for side in "ab"
            ),
        )
    )
    a_match_sql = f"if(first_a >= first_b OR first_a - before_b <= {to_micros(max_gap)}, first_a, NULL)"
    b_match_sql = f"if(first_b >= first_a OR first_b - before_a <= {to_micros(max_gap)}, first_b, NULL)"
    matched_at_sql = (
        f"timestamp_micros(least({a_match_sql}, {b_match_sql})) AS matched_at"
    )
    return timestamps.selectExpr(*PAIR_KEY, matched_at_sql).filter(
        "matched_at IS NOT NULL"
    )


def _confirmed_table(spark: SparkSession, state_path: str) -> MergedTable:
    schema = "user_a bigint, user_b bigint, confirmed_at timestamp"
    return MergedTable(spark, f"{state_path}/confirmed", schema, PAIR_KEY)
