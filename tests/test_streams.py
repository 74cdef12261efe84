"""Tests that streams and stored tables are unaffected by batching, arrival order or crashes."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from kithnet.streaming.feeds import (
    deduplicate_stream,
    read_parquet_stream,
    read_text_stream,
    start_foreach_batch,
)
from tests import odd_network
from tests.helpers import arrow_table, collect_sorted_rows, write_lines

TABLES = odd_network.generate_tables()


def make_overlapping_batches(table_name):
    """Split the table's rows, in random order, into three batches where adjacent ones overlap."""
    rows = Random(5).sample(TABLES[table_name], len(TABLES[table_name]))
    batch_size = len(rows) // 3
    return [
        rows[:batch_size],
        rows[batch_size - 10 : 2 * batch_size],
        rows[2 * batch_size - 10 :],
    ]


def make_input_stream(spark, table_name, input_dir):
    """Write each batch to a file and return a stream that reads one file per micro-batch."""
    input_dir.mkdir(parents=True)
    for batch_id, rows in enumerate(make_overlapping_batches(table_name)):
        if table_name == "adjacency_lines":
            write_lines(input_dir / f"{batch_id}.txt", (line for *_, line in rows))
        else:
            pq.write_table(
                arrow_table(table_name, rows), input_dir / f"{batch_id}.parquet"
            )
    if table_name == "adjacency_lines":
        return read_text_stream(spark, str(input_dir), maxFilesPerTrigger=1)
    return read_parquet_stream(spark, str(input_dir), table_name, maxFilesPerTrigger=1)


def test_deduplicates_across_batches_with_same_timestamp(spark, tmp_path):
    batches = []

    def process_batch(batch_id, batch_df):
        batches.append((batch_id, collect_sorted_rows(batch_df)))
        if len(batches) == 2:
            raise RuntimeError("simulated crash")

    def run_stream():
        lines = read_text_stream(spark, str(tmp_path / "inbox")).select("line_text")
        start_foreach_batch(
            deduplicate_stream(lines), str(tmp_path), process_batch, 2
        ).awaitTermination()

    write_lines(tmp_path / "inbox" / "0.txt", "aab")
    run_stream()
    write_lines(tmp_path / "inbox" / "1.txt", "bcc")
    write_lines(tmp_path / "inbox" / "2.txt", "cd")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_stream()

    # Simulate a frozen clock by giving both batches the same timestamp in the offset log.
    offsets_dir = tmp_path / "checkpoint" / "offsets"
    timestamp_pattern = re.compile(r'"batchTimestampMs":\d+')
    (first_timestamp,) = timestamp_pattern.findall((offsets_dir / "0").read_text())
    (offsets_dir / "1").write_text(
        timestamp_pattern.sub(first_timestamp, (offsets_dir / "1").read_text())
    )
    (offsets_dir / ".1.crc").unlink(missing_ok=True)
    run_stream()
    assert batches == [(1, [("a",), ("b",)]), *2 * [(2, [("c",), ("d",)])]]
