"""Skew-aware joins using key salting.

A *hub* is a hot key with more than ``spark.kithnet.hubSize`` rows. Operators may collect a
non-hub user's friends into a single array. A hub's friends remain separate rows, and joins
distribute those rows across many tasks by salting the join key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.plans.sizes import fits_broadcast, would_auto_broadcast
from kithnet.plans.staging import materialize

HUB_SIZE_SETTING = "spark.kithnet.hubSize"
DEFAULT_HUB_SIZE = 512

# Up to this many of the largest hubs are inlined as literals; more require a table lookup.
NAMED_HUBS_SETTING = "spark.kithnet.namedHubs"
DEFAULT_NAMED_HUBS = 500

MAX_SALTS = 16384
SALT = "salt"


class Hubs:
    """Detects the hubs among the values of ``key``, a bigint expression over ``df``.

    ``weight`` is the number of entries each row represents. Sizes are computed lazily. They only
    affect how work is partitioned, so any upper bound on the true sizes is valid: hubs detected
    in a table can be reused for any subset of that table.
    """

    def __init__(
        self, df: DataFrame, key: str, weight: str = "1", threshold: int | None = None
    ):
        conf = df.sparkSession.conf
        self.threshold = threshold or int(
            conf.get(HUB_SIZE_SETTING, str(DEFAULT_HUB_SIZE))
        )
        self._max_named = int(conf.get(NAMED_HUBS_SETTING, str(DEFAULT_NAMED_HUBS)))
        self._rows = df
        self._key = key
        self._weight = weight
        self._origin = copy_context()

    @property
    def count(self) -> int | None:
        """The number of hubs, or None if there are too many to inline."""
        return len(self._named) if len(self._named) < self._max_named else None

    @property
    def total_size(self) -> int | None:
        """The sum of all hub sizes, or None if there are too many hubs to inline."""
        return None if self.count is None else sum(self._named.values())

    def with_sizes(self, df: DataFrame, **keys: str) -> DataFrame:
        """For each ``name=key``, add a column with that key's hub size, or 0 for non-hubs."""
        if self.count is not None:
            return self._with_named_sizes(df, **keys)
        for name, key in keys.items():
            hub_col = unique_column_name(df, "hub_id")
            keyed_df = df.withColumn(hub_col, F.expr(key))
            sizes_df = self._table.toDF(hub_col, name)
            joined = self._join(
                keyed_df,
                sizes_df,
                [hub_col],
                "left",
                [hub_col],
                "*",
                self._with_named_sizes,
            )
            df = joined.drop(hub_col).withColumn(name, F.expr(f"ifnull({name}, 0)"))
        return df

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        *,
        hot: Sequence[str] | None = None,
        spread: str = "*",
        at_most: int | None = None,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join where ``left`` may be skewed towards hubs.

        If ``right`` is small, Spark broadcasts it; ``at_most`` is an optional measured upper bound
        on its row count. Otherwise, hub rows in ``left`` are salted by the hash of ``spread``, and
        hub rows in ``right`` are replicated for each salt. A row is a hub row if all ``hot``
        expressions (the join keys by default) evaluate to hubs.
        """
        on = _key_columns(on)
        return self._join(
            left, right, on, how, hot or on, spread, self.with_sizes, at_most
        )

    def deal(
        self, df: DataFrame, hot: Sequence[str], spread: str, salt_col: str = SALT
    ) -> DataFrame:
        """Assign each row a salt. It depends only on the row, so task retries are deterministic."""
        return _assign_salt(
            self._with_salt_count(df, hot, salt_col, self.with_sizes), salt_col, spread
        )

    def copy(
        self, df: DataFrame, hot: Sequence[str], salt_col: str = SALT
    ) -> DataFrame:
        """Replicate each row for every salt that :meth:`deal` can assign to its key."""
        return _replicate_per_salt(
            self._with_salt_count(df, hot, salt_col, self.with_sizes), salt_col
        )

    def _join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: list[str],
        how: str,
        hot: Sequence[str],
        spread: str,
        with_sizes: Callable[..., DataFrame],
        at_most: int | None = None,
    ) -> DataFrame:
        if fits_broadcast(right, at_most):
            # Without a hint, Spark might broadcast ``left``, whose size hasn't been verified.
            may_broadcast_left = how == "inner" and would_auto_broadcast(left)
            return left.join(
                F.broadcast(right) if may_broadcast_left else right, on, how
            )
        if would_auto_broadcast(right):
            right = right.hint("merge")
        if not self._named:
            return left.join(right, on, how)
        salt_col = unique_column_name(right, unique_column_name(left, SALT))
        left, right = (
            self._with_salt_count(side, hot, salt_col, with_sizes)
            for side in (left, right)
        )
        return (
            _assign_salt(left, salt_col, spread)
            .join(_replicate_per_salt(right, salt_col), [*on, salt_col], how)
            .drop(salt_col)
        )

    def _with_salt_count(
        self,
        df: DataFrame,
        hot: Sequence[str],
        count_col: str,
        with_sizes: Callable[..., DataFrame],
    ) -> DataFrame:
        size_cols = {
            unique_column_name(df, f"hub_size_{i}"): key for i, key in enumerate(hot)
        }
        counts_sql = ", ".join(
            f"1 + {size_col} div {self.threshold}" for size_col in size_cols
        )
        salt_count = F.expr(f"int(least({MAX_SALTS}, {counts_sql}))")
        return (
            with_sizes(df, **size_cols)
            .withColumn(count_col, salt_count)
            .drop(*size_cols)
        )

    def _with_named_sizes(self, df: DataFrame, **keys: str) -> DataFrame:
        size_exprs = (
            f"{self._named_size(key)} AS {name}" for name, key in keys.items()
        )
        return df.selectExpr("*", *size_exprs)

    def _named_size(self, key: str) -> str:
        if not self._named:
            return "0L"
        hub_ids = ", ".join(f"{hub_id}L" for hub_id in self._named)
        map_args = ", ".join(
            f"{hub_id}L, {size}L" for hub_id, size in self._named.items()
        )
        return f"if({key} IN ({hub_ids}), map({map_args})[{key}], 0L)"

    @cached_property
    def _sizes(self) -> DataFrame:
        return (
            self._rows.groupBy(F.expr(f"{self._key} AS hub_id"))
            .agg(F.expr(f"sum({self._weight}) AS hub_size"))
            .filter(f"hub_id IS NOT NULL AND hub_size > {self.threshold}")
        )

    @cached_property
    def _named(self) -> dict[int, int]:
        largest_hubs = self._sizes.orderBy(F.desc("hub_size"), "hub_id").limit(
            self._max_named
        )
        return dict(largest_hubs.collect())

    @cached_property
    def _table(self) -> DataFrame:
        # Materialize in the context captured at construction: the table must live as long as this
        # object, not just the scratch scope that first accesses it.
        return self._origin.run(materialize, self._sizes, "hubs")


def skew_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a deduplicated ``df`` to ``table`` on keys of any type, with hot keys unknown upfront.

    Unless ``table`` is small, hot keys are detected with an extra pass over the keys of ``df``.
    """
    return Hubs(df, _key_hash_expr(on)).join(
        df, table, on, how, hot=[_key_hash_expr(on)]
    )


def skew_join_distinct(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`skew_join`, but deduplicate ``df`` first, as identical rows get the same salt."""
    return Hubs(df, _key_hash_expr(on)).join(
        df.distinct(), table, on, how, hot=[_key_hash_expr(on)]
    )


def prefilter_by_broadcast_keys(
    table: DataFrame, small_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the keys in ``small_df``, if those keys can be broadcast.

    This is only an optimization: a later join with ``small_df`` avoids shuffling the full table.
    """
    keys = small_df.select(*_key_columns(on))
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    return table.join(keys, _key_columns(on), "left_semi")


def left_join_large_table(
    small_df: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Left-join a small DataFrame, e.g. a ranking or batch, to a large table with unique keys."""
    return small_df.join(
        prefilter_by_broadcast_keys(table, small_df, on), _key_columns(on), "left"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _assign_salt(df: DataFrame, count_col: str, spread: str) -> DataFrame:
    return df.withColumn(count_col, F.expr(f"pmod(hash({spread}), {count_col})"))


def _replicate_per_salt(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn(count_col, F.expr(f"explode(sequence(0, {count_col} - 1))"))


def _key_columns(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _key_hash_expr(on: str | Sequence[str]) -> str:
    return f"xxhash64({', '.join(_key_columns(on))})"
