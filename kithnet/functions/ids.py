"""Column expressions for parsing user ids and ordering id pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_id(text_col: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null if malformed or out of range."""
    return F.expr(
        rf"if({text_col} RLIKE r'\A[+-]?[0-9]+\z', try_cast({text_col} AS bigint), NULL)"
    )


def parse_id_list(text_col: str) -> Column:
    """Parse comma-separated ids into a bigint array, skipping empty elements.

    If any id is invalid, the result is null or contains a null; see :func:`all_ids_valid`.
    """
    ids_sql = f"try_cast(array_remove(split({text_col}, ','), '') AS array<bigint>)"
    # A cast alone would accept control characters around a number.
    return F.expr(f"if({text_col} RLIKE '[^0-9,+-]', NULL, {ids_sql})")


def all_ids_valid(ids_col: str) -> Column:
    """Check whether :func:`parse_id_list` parsed every element."""
    return F.expr(f"{ids_col} IS NOT NULL AND forall({ids_col}, id -> id IS NOT NULL)")


def ordered_pair(left_col: str, right_col: str) -> list[Column]:
    """Return two non-null ids in ascending order as ``user_a`` and ``user_b``."""
    return [
        F.expr(f"least({left_col}, {right_col}) AS user_a"),
        F.expr(f"greatest({left_col}, {right_col}) AS user_b"),
    ]
