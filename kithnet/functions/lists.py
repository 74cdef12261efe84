"""Format and parse the bracketed lists in reports, such as ``[2, 10]`` or ``[Ann:OH, Bo:TX]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_list(array_sql: str) -> Column:
    """Format an array of ids or strings as ``[a, b]``, or ``[]`` if it is empty."""
    return F.expr(
        f"concat('[', array_join(cast({array_sql} AS array<string>), ', '), ']')"
    )


def format_profile_list(profiles_col: str) -> Column:
    """Format profile structs as ``[name:state, name:state]``; nulls become empty strings."""
    return format_list(
        f"transform({profiles_col}, p -> concat(ifnull(p.name, ''), ':', ifnull(p.state, '')))"
    )


def parse_formatted_ids(text_col: str) -> Column:
    """Parse a string produced by :func:`format_list` back into an array of ids."""
    elements_sql = f"split(substring({text_col}, 2, length({text_col}) - 2), ', ')"
    return F.expr(f"cast(array_remove({elements_sql}, '') AS array<bigint>)")
