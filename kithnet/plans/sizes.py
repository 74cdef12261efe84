"""DataFrame size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Statistics mostly report compressed bytes on disk; rows are several times larger in memory.
_BYTES_PER_PARTITION = 16 * 2**20

# Spark's statistics assume that these operators output no more rows than they read.
_ROW_GENERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Generate|MapInArrow|FlatMap\w+) ", re.MULTILINE
)


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether ``df`` fits within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's statistics ignore rows generated by ``explode`` or a Python function. Such plans
    trigger a count, unless the caller passes a measured upper bound as ``max_rows``.
    """
    if not would_auto_broadcast(df):
        return False
    if not _ROW_GENERATOR_PATTERN.search(
        df._jdf.queryExecution().optimizedPlan().treeString()
    ):
        return True
    return (df.count() if max_rows is None else max_rows) <= max_broadcast_rows(df)


def would_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` based on plan statistics alone."""
    threshold = _broadcast_threshold(df)
    return threshold >= 0 and size_in_bytes(df) <= threshold


def max_broadcast_rows(df: DataFrame) -> int:
    """Return how many rows with the schema of ``df`` fit within the broadcast threshold."""
    return _broadcast_threshold(df) // (8 + df._jdf.schema().defaultSize())


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Estimate the partition count for a shuffle that adaptive query execution can't coalesce."""
    spark = df.sparkSession
    required_partitions = size_in_bytes(df) // _BYTES_PER_PARTITION
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(required_partitions, spark.sparkContext.defaultParallelism), max_partitions
    )


def estimate_partitions_from_files(df: DataFrame, expansion_factor: int) -> int:
    """Like :func:`estimate_shuffle_partitions`, for input files that grow by ``expansion_factor``.

    Uses the source file sizes, since Spark's estimate for parsed text is only a fraction of them.
    The result can be up to ``expansion_factor`` times ``spark.sql.shuffle.partitions``.
    """
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    max_partitions = expansion_factor * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        estimate_shuffle_partitions(df),
        min(expansion_factor * input_bytes // _BYTES_PER_PARTITION, max_partitions),
    )


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
