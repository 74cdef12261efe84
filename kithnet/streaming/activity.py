"""Streaming activity metrics over friend-list changes: hourly totals and add-burst alerts.

The stream is deduplicated with streaming state, and each micro-batch increments the stored counts.
Counts are sorted by period ``start`` in microseconds, so a batch reads only the periods it updates.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithnet.functions.dates import to_micros, period_start
from kithnet.operators.changes import USABLE_FRIEND_CHANGE
from kithnet.plans.pruning import prune_by_keys
from kithnet.sources.merged_table import MergedTable
from kithnet.streaming.feeds import deduplicate_stream, start_foreach_batch

HOUR = timedelta(hours=1)

_HOURLY_COUNTS = {
    "add_count": "fact = 'add'",
    "remove_count": "fact = 'remove'",
    "user_count": "fact = 'active'",
    "late_count": "is_late",
}
_WINDOW_KEY = ["start", "user_id"]


def start_hourly_changes(
    changes: DataFrame, state_path: str, late_after: timedelta = HOUR, **options: Any
) -> StreamingQuery:
    """Count adds, removals, distinct users and late arrivals per UTC hour of ``changed_at``.

    Each change expands into two fact rows: one for the change and one marking its user as active
    in that hour. Deduplicating these rows both drops redeliveries and counts each user once.
    """
    is_late = (
        f"unix_micros(received_at) - unix_micros(changed_at) > {to_micros(late_after)}"
    )
    facts = (
        changes.filter(USABLE_FRIEND_CHANGE)
        .withColumn("start", F.unix_micros(period_start("changed_at", HOUR)))
        .selectExpr(
            "start",
            f"stack(2, change_kind, change_id, {is_late}, 'active', user_id, false)"
            " AS (fact, id, is_late)",
        )
    )
    table = _hourly_counts_table(changes.sparkSession, state_path)

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        counts = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _HOURLY_COUNTS.items()
        )
        table.merge(
            batch_number,
            lambda: _add_stored_counts(
                table, batch_df.groupBy("start").agg(*counts), ["start"]
            ),
        )

    return start_foreach_batch(
        deduplicate_stream(facts), state_path, process_batch, **options
    )


def read_hourly_changes(spark: SparkSession, state_path: str) -> DataFrame:
    """Return the current ``(hour_start, add_count, remove_count, user_count, late_count)`` rows."""
    hourly_counts = _hourly_counts_table(spark, state_path).read()
    return hourly_counts.selectExpr(
        "timestamp_micros(start) AS hour_start", *_HOURLY_COUNTS
    )


def start_add_bursts(
    changes: DataFrame,
    state_path: str,
    min_adds: int = 20,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    **options: Any,
) -> StreamingQuery:
    """Alert when a user adds at least ``min_adds`` distinct friends within a sliding ``window``.

    The batch that reaches the threshold creates the alert, and later adds increase its count.
    """
    adds = (
        changes.filter(f"{USABLE_FRIEND_CHANGE} AND change_kind = 'add'")
        .select("user_id", "friend_id", F.window("changed_at", window, slide))
        .selectExpr("unix_micros(window.start) AS start", "user_id", "friend_id")
    )
    windows = _window_counts_table(changes.sparkSession, f"{state_path}/windows")
    alerts = _window_counts_table(changes.sparkSession, f"{state_path}/alerts")

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        increments = batch_df.groupBy(*_WINDOW_KEY).agg(
            F.expr("count(*) AS added_count")
        )
        windows.merge(
            batch_number, lambda: _add_stored_counts(windows, increments, _WINDOW_KEY)
        )
        alerts.merge(
            batch_number,
            lambda: windows.changes(batch_number).filter(
                F.col("added_count") >= min_adds
            ),
        )

    return start_foreach_batch(
        deduplicate_stream(adds), state_path, process_batch, **options
    )


def read_add_bursts(spark: SparkSession, state_path: str) -> DataFrame:
    """Return the alerts raised so far as ``(user_id, window_start, added_count)``."""
    alerts = _window_counts_table(spark, f"{state_path}/alerts").read()
    return alerts.selectExpr(
        "user_id", "timestamp_micros(start) AS window_start", "added_count"
    )


def _add_stored_counts(
    table: MergedTable, increments: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the counts in ``increments`` plus those stored in ``table`` for the same keys."""
    stored = prune_by_keys(table.read(), increments, ["start"]).join(
        increments, key_columns, "left_semi"
    )
    sums = (
        F.sum(name).alias(name)
        for name in increments.columns
        if name not in key_columns
    )
    return increments.unionByName(stored).groupBy(*key_columns).agg(*sums)


def _hourly_counts_table(spark: SparkSession, state_path: str) -> MergedTable:
    schema = ", ".join(f"{name} bigint" for name in ["start", *_HOURLY_COUNTS])
    return MergedTable(spark, f"{state_path}/hours", schema, ["start"])


def _window_counts_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(
        spark, path, "start bigint, user_id bigint, added_count bigint", _WINDOW_KEY
    )
