"""Distribute this package to executors on clusters where it isn't installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from kithnet.plans.staging import write_scratch_file

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
                )
        sc.addPyFile(write_scratch_file(spark, "kithnet", ".zip", buffer.getvalue()))
        _shipped_app_ids.add(sc.applicationId)
