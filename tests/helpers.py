"""Test helpers for building inputs, comparing results and measuring Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from kithnet.operators.graph import FriendGraph
from kithnet.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def new_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of ``table_name``; missing trailing values are null."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet; those missing from ``tables`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_bidirectional_edges(
    friendships: Iterable[tuple[int, int]],
) -> list[tuple[int, int]]:
    return [edge for a, b in friendships for edge in ((a, b), (b, a))]


def make_graph(
    spark: SparkSession, friendships: Iterable[tuple[int, int]]
) -> FriendGraph:
    return FriendGraph.from_links(
        make_df(spark, "friend_links", to_bidirectional_edges(friendships))
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps as naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        [_drop_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(
        zip(*columns), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, comparing floating-point values within a tolerance."""
    assert actual == [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]


def measure_rows_read(spark: SparkSession, work: Callable[[], object]) -> int:
    """Return the number of rows ``work`` reads from files. No other jobs may run concurrently."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, work))


def measure_shuffle_rows(spark: SparkSession, work: Callable[[], object]) -> int:
    """Like :func:`measure_rows_read`, but for shuffle records written."""
    return sum(stage.shuffleWriteRecords() for stage in _capture_stages(spark, work))


def measure_shuffle_bytes(spark: SparkSession, work: Callable[[], object]) -> int:
    """Like :func:`measure_rows_read`, but for compressed shuffle bytes written."""
    return sum(stage.shuffleWriteBytes() for stage in _capture_stages(spark, work))


def measure_result_bytes(spark: SparkSession, work: Callable[[], object]) -> int:
    """Like :func:`measure_rows_read`, but for task result bytes sent to the driver."""
    return sum(stage.resultSize() for stage in _capture_stages(spark, work))


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_part_files(output_dir: Path | str) -> list[list[str]]:
    """Return the lines of each part file in ``output_dir``, ordered by file name."""
    parts = sorted(Path(output_dir).glob("part-*"))
    return [part.read_bytes().decode().split("\n")[:-1] for part in parts]


def read_output_lines(output_dir: Path | str) -> list[str]:
    return [line for part in read_part_files(output_dir) for line in part]


def _capture_stages(spark: SparkSession, work: Callable[[], object]) -> list:
    """Run ``work`` and return the metrics of its stages.

    Uses a dedicated status store, because a long-running session's store evicts stages.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.ui.retainedStages", "1000000")
    status_store = jvm.org.apache.spark.status.AppStatusStore.createLiveStore(
        conf, jvm.scala.Option.empty()
    )
    first_stage_id = context.dagScheduler().nextStageId()
    context.addSparkListener(status_store.listener().get())
    try:
        work()
        context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
        return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    finally:
        context.removeSparkListener(status_store.listener().get())
        status_store.close()


def _drop_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value
