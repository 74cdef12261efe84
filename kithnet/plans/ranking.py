"""Ranking helpers that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithnet.plans.staging import materialize

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``place`` as the first column.

    Each task emits only its local top ``k``.
    """
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_rows_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``place`` column.

    Spark also applies the row number limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so skewed groups are truncated map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``before``, the sum of the integer ``value_expr`` over all preceding rows.

    ``order_by`` must define a total order. Each task sums one range partition, and only the
    partition totals are combined in a single task.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    totals = partitioned.groupBy("range").agg(F.expr(f"sum({value_expr}) AS total"))
    offsets = totals.selectExpr(
        "range", "sum(total) OVER (ORDER BY range) - total AS before"
    )
    local_sum_expr = f"sum({value_expr}) OVER (PARTITION BY range ORDER BY {', '.join(order_by)}) - ({value_expr})"
    return partitioned.join(offsets, "range").selectExpr(
        *df.columns, f"before + {local_sum_expr} AS before"
    )
