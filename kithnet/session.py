"""Spark session setup with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse the same few plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash joins over sort-merge joins when partitions are small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Apply window group limits before the shuffle, even when a larger hub size raises the rank limit.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Let identical codegen stages in different plans share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session, or return the active one.

    ``settings`` take precedence, and ``DEFAULT_SETTINGS`` apply only to keys the cluster has
    not configured. None of these settings affect results, so every job works with any session.
    """
    builder = SparkSession.builder.appName("kithnet")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark
