"""Context manager shared by jobs that read the text exports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from kithnet.plans.staging import scratch_scope
from kithnet.sources.exports import InputStager, TextOptions
from kithnet.sources.folders import publish_folder


@contextmanager
def text_job(
    spark: SparkSession, output_path: str, options: TextOptions
) -> Iterator[tuple[InputStager, str]]:
    """Yield an input stager and a temporary path; on success, publish it with the rejected lines.

    The job's scratch tables are removed on exit.
    """
    stager = InputStager(spark, options)
    with scratch_scope(spark), publish_folder(spark, output_path) as temp_path:
        yield stager, temp_path
        stager.set_aside(temp_path)
