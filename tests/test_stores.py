"""Tests that persisted state survives restarts and small batches scan only a fraction of it."""

from datetime import datetime

import pytest
from kithnet.plans.staging import materialize
from kithnet.streaming import activity, export_counts
from kithnet.streaming.feeds import read_parquet_stream, read_text_stream
from tests.helpers import (
    make_df,
    collect_sorted_rows,
    measure_rows_read,
    measure_shuffle_rows,
    write_lines,
)

NOW = datetime(2020, 1, 1)

# A ring graph where each user is connected to the three users on each side and to hub -1.
NUM_USERS = 100_000
NUM_ENTRIES = 8 * NUM_USERS


@pytest.fixture(scope="module")
def ring(spark):
    neighbor_pairs = ", ".join(
        f"id, pmod(id + {offset}, {NUM_USERS})" for offset in (-3, -2, -1, 1, 2, 3)
    )
    return spark.range(NUM_USERS).selectExpr(
        f"stack(8, {neighbor_pairs}, id, -1L, -1L, id) (user_id, friend_id)"
    )


def make_removal_df(spark, user, friend):
    return make_df(spark, "friend_changes", [(1, user, friend, "remove", NOW, NOW)])


def process_adds(spark, base_dir, num_events, user, friend, minute):
    """Append ``num_events`` add events and run the burst alert stream to completion.

    ``user``, ``friend`` and ``minute`` are SQL expressions that may reference the row's ``id``.
    """
    timestamp_expr = f"timestamp_seconds(60 * ({minute}))"
    spark.range(num_events).selectExpr(
        "0L AS change_id",
        f"bigint({user}) AS user_id",
        f"bigint({friend}) AS friend_id",
        "'add' AS change_kind",
        f"{timestamp_expr} AS changed_at",
        f"{timestamp_expr} AS received_at",
    ).write.parquet(f"{base_dir}/inbox", mode="append")
    stream = read_parquet_stream(spark, f"{base_dir}/inbox", "friend_changes")
    activity.start_add_bursts(
        stream, f"{base_dir}/state", min_adds=2
    ).awaitTermination()


def test_single_line_batch_scans_few_stored_adjacency_rows(spark, ring, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    lines = ring.filter("least(user_id, friend_id) >= 0").selectExpr(
        "user_id || ' ' || friend_id"
    )
    lines.write.text(str(input_dir))

    def process_new_files():
        stream = read_text_stream(spark, str(input_dir))
        export_counts.start_mutual_counts(stream, state_dir).awaitTermination()

    process_new_files()
    write_lines(input_dir / "late.txt", ["50 54"])
    assert measure_rows_read(spark, process_new_files) < 0.05 * NUM_ENTRIES
    counts = export_counts.read_mutual_counts(spark, state_dir).filter("user_a = 50")
    assert collect_sorted_rows(counts) == [(50, 51, 5), (50, 52, 4), (50, 53, 3)]


def test_late_add_event_reads_only_affected_windows(spark, tmp_path):
    process_adds(spark, tmp_path, NUM_USERS, user="id", friend=-1, minute="id div 10")
    rows_read = measure_rows_read(
        spark, lambda: process_adds(spark, tmp_path, 1, user=70, friend=-2, minute=8)
    )
    assert rows_read < 0.05 * NUM_USERS
    alerts = activity.read_add_bursts(spark, f"{tmp_path}/state")
    assert collect_sorted_rows(alerts) == [
        (70, datetime(1970, 1, 1, 0, minute), 2) for minute in (0, 5)
    ]


def test_add_events_are_deduplicated_before_shuffle_and_counted_once(spark, tmp_path):
    def process_duplicates():
        process_adds(spark, tmp_path, NUM_USERS, user=1, friend="id % 2", minute=7)

    assert measure_shuffle_rows(spark, process_duplicates) < 0.01 * NUM_USERS
    process_duplicates()
    alerts = activity.read_add_bursts(spark, f"{tmp_path}/state")
    assert collect_sorted_rows(alerts) == [
        (1, datetime(1970, 1, 1, 0, minute), 2) for minute in (0, 5)
    ]
