"""Run vectorized functions on executors over Arrow chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithnet.llm import arrays
from kithnet.plans.shipping import ship_package
from kithnet.plans.staging import materialize

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 2**20
PORTION_BYTES = 16 * 2**20

Columns = Sequence[np.ndarray | pa.Array | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the columns of ``schema`` in order."""
    ship_package(df.sparkSession)
    build_batch = batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, producing any number of rows of ``schema``."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, sized_by)), schema
    )


def map_groups(
    df: DataFrame,
    key: str | list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size."""
    ship_package(df.sparkSession)
    build_batch = batch_builder(schema)

    def apply(group):
        return pa.Table.from_batches(
            [build_batch(func(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(key).applyInArrow(apply, schema)


def stream_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but stream groups of any size to ``func`` in bounded batches."""
    ship_package(df.sparkSession)
    build_batch = batch_builder(schema)
    target_bytes = PORTION_BYTES

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(_coalesce_batches(batches, target_bytes)))

    return df.groupBy(key).applyInArrow(apply, schema)


def choose_group_count(spark: SparkSession, total: int, per_group: int) -> int:
    """Return a group count that fits ``total``, raised for parallelism if there is enough data."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return 1 + max(total // per_group, min(2 * num_partitions, 50 * total // per_group))


def add_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the columns of ``schema``, which ``func`` computes from ``input_cols``.

    Columns are temporarily renamed to their positions to avoid name collisions in the plan.
    """
    ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    build_batch = batch_builder(schema)
    names = [name.lower() for name in df.columns]
    input_aliases = [str(names.index(name)) for name in input_cols]
    passthrough_idx = [
        i for i, name in enumerate(names) if name not in added_schema.names
    ]
    aliased_df = df.toDF(*map(str, range(len(names))))
    output_schema = StructType(
        [*(aliased_df.schema[i] for i in passthrough_idx), *added_schema]
    )

    def apply(batches):
        for chunk in iter_chunks(batches, input_aliases[0]):
            computed = build_batch(func(*(chunk[name] for name in input_aliases)))
            yield pa.record_batch(
                [*chunk.select(passthrough_idx).columns, *computed.columns],
                output_schema.names,
            )

    result_df = aliased_df.mapInArrow(apply, output_schema)
    return result_df.toDF(
        *(df.columns[i] for i in passthrough_idx), *added_schema.names
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], sized_by: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to ``target_bytes`` of column ``sized_by``, exceeded by at most one value."""
    for batch in batches:
        column = batch[sized_by]
        is_vector = pa.types.is_list(column.type)
        sizes = (
            pc.multiply(column.value_lengths(), 8)
            if is_vector
            else pc.binary_length(column)
        )
        byte_offsets = arrays.lengths_to_bounds(sizes.fill_null(0).to_numpy())[:-1]
        starts = np.flatnonzero(arrays.changes(byte_offsets // target_bytes)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def iter_chunks_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like :func:`iter_chunks` on ``text``, with one ``key`` per chunk. Keys must not be null."""
    for batch in batches:
        key_codes = batch[key].dictionary_encode().indices.to_numpy()
        order = np.argsort(key_codes, kind="stable")
        for row_idx in np.split(
            order, np.flatnonzero(arrays.changes(key_codes[order]))[1:]
        ):
            yield from iter_chunks([batch.take(row_idx)], "text", target_bytes)


def batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a record batch from columns, casting them to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        typed_columns = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.record_batch(typed_columns, arrow_schema)

    return build_batch


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``max_ids`` labelled ids, sampled by hash.

    Labels other than 0 and 1 are ignored, and an id with both counts as 1. The limit keeps the
    ids small enough to broadcast, so no text is shuffled.
    """
    sample = (
        labels.select("doc_id", F.col(label_col).try_cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    broadcast_labels = F.broadcast(materialize(sample, "labels"))
    return (
        docs.select("doc_id", "text")
        .join(broadcast_labels, "doc_id")
        .select("text", "label")
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
