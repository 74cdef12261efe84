"""Read text files into DataFrames of lines, and restore archived lines to text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithnet.plans.sizes import estimate_shuffle_partitions
from kithnet.plans.staging import materialize

# Spark zero-pads part file numbers to five digits.
_MAX_SORTABLE_FILES = 100_000

_HEX_DIGITS_PER_FOLDER = 240


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a headerless text file, or a directory of them, as ``(file_name, position, line_text)``.

    ``position`` orders the lines within a file, even when it is split across tasks. Without
    ``line_end``, LF, CR and CRLF are all treated as line separators. Like every Spark reader,
    this skips files whose names start with ``_`` or ``.``.
    """
    return spark.read.text(
        str(path), lineSep=line_end, recursiveFileLookup=True
    ).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
        "struct(_metadata.file_block_start AS split_start,"
        " monotonically_increasing_id() AS row_id) AS position",
        "value AS line_text",
    )


def read_numbered_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text as ``(file_name, line_no, line_text)``, numbering each file's lines from 1.

    The cumulative sum runs over per-split line counts, avoiding a window over individual lines.
    """
    lines_df = read_lines(spark, path, line_end).select(
        "file_name", "position.*", "line_text"
    )
    lines_df = materialize(lines_df, "lines")
    offsets_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(F.expr("count(*) AS line_count"), F.expr("max(row_id) AS last_row_id"))
        .selectExpr(
            "file_name",
            "split_start",
            "sum(line_count) OVER (PARTITION BY file_name ORDER BY split_start) - last_row_id"
            " AS shift",
        )
    )
    return lines_df.join(offsets_df, ["file_name", "split_start"]).selectExpr(
        "file_name", "row_id + shift AS line_no", "line_text"
    )


def write_in_order(lines_df: DataFrame, path: str, *sort_cols: str) -> None:
    """Write ``line_text`` to files that are globally sorted by ``sort_cols`` when read in name order."""
    _repartition_by_range(lines_df, *sort_cols).sortWithinPartitions(*sort_cols).select(
        "line_text"
    ).write.text(str(path))


def restore_in_order(lines_df: DataFrame, path: str) -> None:
    """Restore archived ``(file_name, line_no, line_text)`` rows to a directory of text files.

    Each source file becomes a subdirectory, which multiple tasks may write. Reading the output
    files in path order yields the original line order.
    """
    partition_cols = _file_name_partition_columns(lines_df)
    partitioned_df = _repartition_by_range(
        lines_df, "file_name", "line_no"
    ).withColumns(partition_cols)
    _write_partitioned_text(
        partitioned_df.sortWithinPartitions(*partition_cols, "line_no"),
        path,
        *partition_cols,
    )


def restore_unordered(
    lines_df: DataFrame, path: str, *outer_partition_cols: str
) -> None:
    """Like :func:`restore_in_order`, but without a shuffle, so line order is not guaranteed.

    The output is partitioned by ``outer_partition_cols`` first, then by source file.
    """
    partition_cols = _file_name_partition_columns(lines_df)
    _write_partitioned_text(
        lines_df.withColumns(partition_cols),
        path,
        *outer_partition_cols,
        *partition_cols,
    )


def source_file_name(path_col: str) -> Column:
    """Decode the full source file name from a restored file's path, leaving other paths unchanged."""
    hex_chunks = F.regexp_extract_all(path_col, F.lit("/origin[0-9]+=x([0-9A-F]*)"))
    decoded_name = F.unhex(F.array_join(hex_chunks, "")).cast("string")
    return F.when(F.size(hex_chunks) > 0, decoded_name).otherwise(F.col(path_col))


def _file_name_partition_columns(lines_df: DataFrame) -> dict[str, Column]:
    """Hex-encode ``file_name`` as a partition column, or as several if the name is long.

    Hex encoding is safe on every file system and preserves the sort order of the names.
    """
    max_name_bytes = lines_df.agg(F.max(F.octet_length("file_name"))).first()[0] or 1
    chunk_starts = range(1, 2 * max_name_bytes + 1, _HEX_DIGITS_PER_FOLDER)
    hex_chunks = (
        F.substring(F.hex("file_name"), start, _HEX_DIGITS_PER_FOLDER)
        for start in chunk_starts
    )
    return {
        f"origin{index}": F.concat(F.lit("x"), chunk)
        for index, chunk in enumerate(hex_chunks)
    }


def _repartition_by_range(lines_df: DataFrame, *sort_cols: str) -> DataFrame:
    return lines_df.repartitionByRange(
        min(estimate_shuffle_partitions(lines_df), _MAX_SORTABLE_FILES), *sort_cols
    )


def _write_partitioned_text(
    lines_df: DataFrame, path: str, *partition_cols: str
) -> None:
    lines_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(str(path))
