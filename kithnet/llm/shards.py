"""Read-only lookup tables of any size that map 64-bit hashes to numeric values inside tasks.

Executors sort each hash range into a *shard* and write it to the shared folder. A task
memory-maps a shard on first access, so no process has to load a whole table, and a
:class:`ShardedTable` itself is only a path and two integers.

Shards in a mounted folder are mapped in place. For a remote store, each executor downloads the
shards it needs to its Spark files directory; they can be fetched again at any time. Spark
distributes the whole table only if Arrow can't open the store.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks
from kithnet.plans.staging import scratch_path
from kithnet.sources.folders import Folder, unique_name

NUMBERS_PER_SHARD = 1_000_000

# More shards speed up writes but slow down lookups, so exceed this only if table size requires it.
_SHARDS_FOR_SPEED = 16

_PACKED = "shard bigint, content binary"


@dataclass(frozen=True)
class ShardedTable:
    """A table of ``width`` values per key. A key's top ``bits`` select its shard in ``folder``.

    ``folder`` is a URI or, if Spark distributes the table, its ``SparkFiles`` name.
    """

    folder: str
    bits: int
    width: int

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the row of values for each unsigned key, or zeros if the key is missing."""
        rows = np.zeros((len(keys), self.width))
        matched_idx, matched_rows = self.find(keys)
        rows[matched_idx] = matched_rows
        return rows

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` present in the table, in any order, and their rows."""
        shard_ids = (keys >> 1 >> (63 - self.bits)).astype(
            np.min_scalar_type(2**self.bits - 1)
        )
        order = np.argsort(shard_ids, kind="stable")
        positions = [order[:0]]
        rows = [np.zeros((0, self.width))]
        for key_idx in np.split(
            order, np.flatnonzero(arrays.changes(shard_ids[order]))
        )[1:]:
            if shard := _open_shard(self, int(shard_ids[key_idx[0]])):
                matched_idx, row_idx = shard.find(keys[key_idx] << self.bits)
                positions.append(key_idx[matched_idx])
                rows.append(shard.values.take(row_idx, axis=0))
        return np.concatenate(positions), np.concatenate(rows)


def write_sharded(
    rows: DataFrame, at_most: int, width: int | None = None
) -> ShardedTable:
    """Write rows with a unique, uniformly distributed bigint ``key`` and numeric columns as shards.

    ``at_most`` is an upper bound on the row count. Columns may also be fixed-length arrays, in
    which case ``width`` must give the total number of values per row.
    """
    spark = rows.sparkSession
    value_cols = [name for name in rows.columns if name != "key"]
    width = width or len(value_cols)
    num_writers = min(
        tasks.choose_group_count(spark, at_most * width, NUMBERS_PER_SHARD),
        _SHARDS_FOR_SPEED,
    )
    bits = max(at_most * width // NUMBERS_PER_SHARD, num_writers - 1).bit_length()
    folder = Folder(spark, scratch_path(spark, "shards"))
    shard_id = F.shiftright(F.shiftrightunsigned("key", 1), 63 - bits)
    serialize = partial(_serialize_shard, bits=bits, values=value_cols)
    serialized = tasks.map_groups(
        rows.withColumn("shard", shard_id), "shard", serialize, _PACKED
    )
    # The text writer copies a value's bytes unchanged, so the file can be memory-mapped.
    writer = serialized.selectExpr("shard", "string(content)").write.partitionBy(
        "shard"
    )
    writer.text(folder.path, compression="none")

    uri = quote(folder.path, safe="/:@").replace("s3a://", "s3://", 1)
    if not _opens(uri):
        spark.sparkContext.addFile(folder.path, recursive=True)
        uri = folder.path.rpartition("/")[2]
    return ShardedTable(uri, bits, width)


class _Shard(NamedTuple):
    """Sorted ``keys`` without their shard prefix, ending in a max-uint64 sentinel with zero values.

    ``starts`` holds the offset of each equal-width key slot, which keeps linear probing short.
    """

    keys: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    def find(self, lookup_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_idx = self.starts.take(_slots(lookup_keys, len(self.starts)))
        pending = np.flatnonzero(self.keys.take(row_idx) < lookup_keys)
        while len(pending):
            row_idx[pending] += 1
            pending = pending[self.keys.take(row_idx[pending]) < lookup_keys[pending]]
        matched_idx = np.flatnonzero(self.keys.take(row_idx) == lookup_keys)
        return matched_idx, row_idx[matched_idx]


def _slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(num_slots) >> 32).view(np.int64)


def _serialize_shard(
    rows: pa.RecordBatch, bits: int, values: list[str]
) -> tasks.Columns:
    keys = np.append(rows["key"].to_numpy().view(np.uint64) << bits, ~np.uint64(0))
    order = np.argsort(keys, kind="stable")
    columns = (
        c.flatten() if pa.types.is_list(c.type) else c
        for c in rows.select(values).columns
    )
    value_matrix = np.hstack(
        [column.to_numpy().reshape(len(rows), -1) for column in columns]
    )
    value_matrix = np.pad(value_matrix, ((0, 1), (0, 0)))
    starts = np.searchsorted(_slots(keys[order], len(keys)), np.arange(len(keys)))
    sections = (
        keys[order].astype("<u8"),
        value_matrix[order].astype("<f8"),
        starts.astype("<i8"),
    )
    return rows["shard"][:1], [b"".join(section.tobytes() for section in sections)]


def _opens(uri: str) -> bool:
    try:
        filesystem, path = fs.FileSystem.from_uri(uri)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


@lru_cache(maxsize=512)
def _open_shard(table: ShardedTable, number: int) -> _Shard | None:
    if not (path := _resolve_local_path(table.folder, number)):
        return None
    buffer = np.asarray(np.memmap(path, "<u8", "r", shape=path.stat().st_size // 8))
    num_keys = len(buffer) // (2 + table.width)
    keys, values, starts = np.split(buffer, [num_keys, -num_keys])
    return _Shard(keys, values.view("<f8").reshape(num_keys, -1), starts.view("<i8"))


def _resolve_local_path(folder: str, number: int) -> Path | None:
    """Return the shard's local path, downloading it if needed, or None if the shard is empty."""
    if "/" not in folder:
        return next(
            Path(SparkFiles.get(folder), f"shard={number}").glob("part-*"), None
        )
    filesystem, root = fs.FileSystem.from_uri(folder)
    files = filesystem.get_file_info(
        fs.FileSelector(f"{root}/shard={number}", allow_not_found=True)
    )
    for file in files:
        if file.base_name.startswith("part-"):
            is_mounted = isinstance(filesystem, fs.LocalFileSystem)
            return (
                Path(file.path)
                if is_mounted
                else _fetch_shard(filesystem, file, number)
            )
    return None


def _fetch_shard(filesystem: fs.FileSystem, file: fs.FileInfo, number: int) -> Path:
    """Download a shard once per executor, using an atomic rename to prevent partial reads."""
    local_path = Path(SparkFiles.get(f"shard-{number}-{file.base_name}"))
    if not local_path.exists():
        temp_path = local_path.with_name(unique_name("fetching"))
        fs.copy_files(file.path, str(temp_path), filesystem, fs.LocalFileSystem())
        temp_path.replace(local_path)
    return local_path
