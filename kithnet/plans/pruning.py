"""Key-based data skipping for sorted Parquet tables.

Keys are pushed down as a scan predicate, which Parquet checks against the min/max statistics of
each row group and page. This is only an optimization: with too many keys, the full table is
scanned. A bitmap of key hashes can then still filter out most rows before a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.plans.sizes import would_auto_broadcast, size_in_bytes

# Small pages make point lookups cheap.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

MAX_KEYS = 50_000

# Up to this many keys use equality predicates, which are checked against pages. Above it, keys
# use IN lists, which are checked against row groups.
_MAX_INLINE_KEYS = 128

# Data skipping only helps if the table has a few pages per key, and more than a few in total.
_BYTES_PER_KEY = 8 * 2**10
_MIN_TABLE_BYTES = 16 * _BYTES_PER_KEY

# The bitmap filter's false positive rate is about 1 in 16, and rises once it hits its 64 MB cap.
_BITS_PER_KEY = 16
_BITS_PER_BITMAP = 2**15
_MAX_BITMAPS = 2**14


def build_key_filter(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> str | None:
    """Build a SQL predicate matching at least the rows whose bigint key is in ``keys_df``.

    Returns None if there are too many keys or the table is too small to benefit.
    """
    table_bytes = size_in_bytes(table)
    if table_bytes < _MIN_TABLE_BYTES:
        return None
    key_limit = min(table_bytes // _BYTES_PER_KEY, MAX_KEYS)
    # The first rows usually exceed the limit or contain every key, which avoids a distinct shuffle.
    non_null_keys = keys_df.select(*on).dropna()
    first_rows = non_null_keys.take(2 * key_limit + 1)
    keys = sorted(set(first_rows))
    if len(keys) <= key_limit and len(first_rows) > 2 * key_limit:
        keys = non_null_keys.distinct().take(key_limit + 1)
    if len(keys) > key_limit:
        return None
    if len(keys) > _MAX_INLINE_KEYS:
        return " AND ".join(
            _in_predicate(column, values) for column, values in zip(on, zip(*keys))
        )
    return _balanced_or(
        [
            " AND ".join(f"{column} = {value}L" for column, value in zip(on, key))
            for key in keys
        ]
    )


def prune_by_keys(table: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``table`` to a superset of the rows whose key is in ``keys_df``."""
    return table.filter(build_key_filter(table, keys_df, on) or "true")


def prune_by_keys_or_bitmap(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Like :func:`prune_by_keys`, but for any number of bigint keys, to reduce a join's shuffle.

    If there are too many keys to inline, they are hashed into a bitmap of bounded size. Unlike a
    join, the bitmap filter is pushed down to the scans, below any shuffle within ``table``.
    """
    if predicate := build_key_filter(table, keys_df, on):
        return table.filter(predicate)
    if would_auto_broadcast(table) or size_in_bytes(table) < _MIN_TABLE_BYTES:
        return table
    num_bitmaps = min(
        1 + _BITS_PER_KEY * keys_df.count() // _BITS_PER_BITMAP, _MAX_BITMAPS
    )
    hash_args = ", ".join(f"bigint({column})" for column in on)
    bit_expr = f"pmod(xxhash64({hash_args}), {num_bitmaps * _BITS_PER_BITMAP})"
    bit_positions = keys_df.selectExpr(
        f"{bit_expr} div {_BITS_PER_BITMAP}", f"{bit_expr} % {_BITS_PER_BITMAP}"
    )
    # Null placeholder rows ensure that every bitmap exists, even if no key hashes to it.
    placeholders = table.sparkSession.range(0, num_bitmaps, 1, 1).selectExpr(
        "id AS part", "NULL AS at"
    )
    word_expr = "int(bigint(conv(hex(substring(bitmap, at, 4)), 16, 10)) << 32 >> 32)"
    words_expr = f"transform(sequence(1, {_BITS_PER_BITMAP // 8}, 4), at -> {word_expr}) AS words"
    bitmap_df = (
        placeholders.union(bit_positions)
        .groupBy("part")
        .agg(F.expr("bitmap_construct_agg(at) AS bitmap"))
        .selectExpr("part", words_expr)
        .selectExpr("flatten(sort_array(collect_list(struct(part, words))).words)")
    )
    bitmap_word = F.get(bitmap_df.scalar(), F.expr(f"int({bit_expr} div 32)"))
    # Words are big-endian, so XOR with 24 maps the bit offset to the correct byte.
    return table.filter(
        F.getbit(bitmap_word, F.expr(f"int({bit_expr} % 32) ^ 24")) == 1
    )


def _in_predicate(column: str, values: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(f'{value}L' for value in sorted(set(values)))})"


def _balanced_or(conditions: list[str]) -> str:
    """Combine conditions into a balanced OR tree, since Spark traverses expressions recursively."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_balanced_or(conditions[:mid])} OR {_balanced_or(conditions[mid:])})"
