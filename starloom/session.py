"""Spark session setup for the CLI. Library functions use the caller's session instead."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Recording the Python call site of every column operation takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Prefer shuffled hash join over sort-merge join when AQE finds that all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A refresh overflows the default codegen cache of 100 classes, which would force many to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "starloom",
    master: str | None = None,
    conf: Mapping[str, object] | None = None,
    auto_broadcast_threshold: int | str | None = None,
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, the launcher's setting applies.

    ``auto_broadcast_threshold`` is the maximum size of a table that Spark automatically broadcasts in a join.
    """
    settings = {**_DEFAULTS, **(conf or {})}
    if auto_broadcast_threshold is not None:
        settings["spark.sql.autoBroadcastJoinThreshold"] = auto_broadcast_threshold
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()
