"""Test that sharded table lookups return the stored values through every task access path."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyarrow import fs

from kithnet.llm import shards, tasks
from tests.helpers import measure_result_bytes, collect_sorted_rows


def entries(spark, size: int):
    key_expr = "CASE id WHEN 0 THEN 0L WHEN 1 THEN -1L WHEN 2 THEN 1L ELSE xxhash64(id) END AS key"
    return spark.range(size).selectExpr(key_expr, "id + 1 AS number", "id / 2 AS half")


def run_lookup(spark, table: shards.ShardedTable, size: int) -> list[tuple]:
    def lookup_batches(batches):
        return (
            table.get(batch["key"].to_numpy().view(np.uint64)).T for batch in batches
        )

    return collect_sorted_rows(
        tasks.map_partitions(entries(spark, size), lookup_batches, "a double, b double")
    )


@pytest.mark.parametrize(
    ("size", "opens"), [(0, True), (3, True), (900, True), (900, False)]
)
def test_lookup_returns_stored_values_and_zeros_for_missing_keys(
    spark, monkeypatch, size, opens
):
    monkeypatch.setattr(shards, "NUMBERS_PER_SHARD", 30)
    monkeypatch.setattr(shards, "_opens", lambda uri: opens)
    table = shards.write_sharded(entries(spark, size), size)
    stored_values = [(n + 1, n / 2) for n in range(size)]
    assert run_lookup(spark, table, size + 50) == [(0, 0)] * 50 + stored_values


def test_shards_are_fetched_from_remote_storage(spark, monkeypatch):
    table = shards.write_sharded(entries(spark, 40), 40)
    remote_location = fs.SubTreeFileSystem(
        "/", fs.LocalFileSystem()
    ), table.folder.removeprefix("file:/")
    monkeypatch.setattr(shards, "fs", SimpleNamespace(**vars(fs)))
    shards.fs.FileSystem = SimpleNamespace(from_uri=lambda uri: remote_location)
    assert table.get(np.array([1, 5], np.uint64)).tolist() == [[3, 1], [0, 0]]
    assert not shards._resolve_local_path(table.folder, 0).is_relative_to(
        f"/{remote_location[1]}"
    )


def test_driver_result_size_stays_bounded_as_table_grows(spark):
    def measure_collected_bytes(size: int) -> int:
        return measure_result_bytes(
            spark, lambda: shards.write_sharded(entries(spark, size), size)
        )

    assert (
        measure_collected_bytes(2_000_000)
        < 2 * measure_collected_bytes(200_000)
        < 500_000
    )
