"""Structured Streaming helpers: file sources, deduplication and ``foreachBatch`` sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithnet.plans.skew import unique_column_name
from kithnet.plans.staging import scratch_path, scratch_scope
from kithnet.sources.dataset import SCHEMAS

# Late rows are never dropped (no watermark), so state must be able to grow beyond the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In a subquery, uuid() and rand() would reuse the same seed across micro-batches.
_RANDOM_HASH_EXPR = "xxhash64(java_method('java.util.UUID', 'randomUUID'))"

_query_start_lock = Lock()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str, **options: Any
) -> DataFrame:
    """Stream the Parquet files under ``input_dir`` using the schema of ``table_name``.

    ``options`` are passed to the file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(input_dir)


def read_text_stream(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Stream the text files under ``input_dir`` as ``(file_name, line_text)``."""
    lines = spark.readStream.options(recursiveFileLookup=True, **options).text(
        input_dir
    )
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Intended for use with :func:`start_foreach_batch`. Streaming ``dropDuplicates`` shuffles every
    duplicate of a row to the same task, whereas an aggregation combines duplicates map-side.

    Each batch tags its rows with a random 64-bit value, and a row is new if all its occurrences
    have the same tag, so the result does not depend on a clock. A replayed batch starts from the
    previous batch's state, so its new tag selects the same rows.
    """
    # A scalar subquery is evaluated once per batch, so all tasks and their retries share the tag.
    batch_tag = (
        stream.sparkSession.range(1, numPartitions=1)
        .selectExpr(_RANDOM_HASH_EXPR)
        .scalar()
    )
    tag_col = unique_column_name(stream, "batch_mark")
    is_new_col = unique_column_name(stream, "is_new")
    return (
        stream.withColumn(tag_col, batch_tag)
        .groupBy(*stream.columns)
        .agg((F.min(tag_col) == F.max(tag_col)).alias(is_new_col))
        .filter(is_new_col)
        .drop(is_new_col)
    )


def start_foreach_batch(
    stream: DataFrame,
    state_path: str,
    process_batch: Callable[[int, DataFrame], None],
    state_partitions: int | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's 1-based number and its new or updated rows.

    After a restart, the last batch may be replayed with the same number. Each batch is first
    staged to Parquet, so state is updated exactly once whether ``process_batch`` reads it many
    times or not at all, and ``process_batch`` runs as a batch job with adaptive query execution.

    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the
    first start. Without a ``trigger``, the query processes the available data and stops.
    """
    spark = stream.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = scratch_path(spark, "batch")
            batch_df.write.parquet(path)
            process_batch(
                batch_id + 1, spark.read.schema(batch_df.schema).parquet(path)
            )

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_path}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(stage_and_process)
    )
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, value)
            for name, value in ROCKSDB_STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _temporary_settings(spark, settings):
            return writer.start()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings; a query started in the block keeps its own copy."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
