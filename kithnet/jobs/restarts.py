"""Support for resuming interrupted jobs without recomputing completed outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from kithnet.plans.staging import scratch_scope
from kithnet.sources.folders import Folder, publish_folder

log = logging.getLogger(__name__)


def ensure_complete(
    spark: SparkSession, path: str, write_output: Callable[[str], None]
) -> str:
    """Write ``path`` unless it is complete, first moving partial output to a hidden sibling."""
    folder = Folder(spark, path)
    if folder.is_complete():
        return path
    if folder.exists():
        backup = folder.hidden_sibling("incomplete")
        log.warning("%s is incomplete and is moved to %s", folder.path, backup.path)
        folder.move_to(backup)
    with scratch_scope(spark), publish_folder(spark, path) as temp_path:
        write_output(temp_path)
    return path
