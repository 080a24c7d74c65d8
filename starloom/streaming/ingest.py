"""Streaming ingestion of source data: CSV files, order changes and geolocation samples."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, try_divide

from starloom.operators.rows import project
from starloom.sources.csv import split_into_blocks, read_blocks
from starloom.sources.schemas import CHANGE_ORDER, SOURCE_SCHEMAS
from starloom.storage.tables import KeyedTable
from starloom.streaming.runtime import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
)


def ingest_csv(
    files: DataFrame, source_name: str, root: str, bind: str = "name"
) -> StreamJob:
    """Parse one source's incoming CSV files and append the typed records with their ``file_name``."""
    blocks = split_into_blocks(files.where(col("source_name") == source_name))
    return create_append_job(
        read_blocks(blocks, SOURCE_SCHEMAS[source_name], bind, keep=["file_name"]), root
    )


def current_orders(order_changes: DataFrame, root: str) -> StreamJob:
    """Upsert the latest version of each order, handling late, out-of-order and duplicate changes.

    The target table resolves versions, so the stream is stateless and never drops a change for being late.
    """
    versions = order_changes.select(*SOURCE_SCHEMAS["orders"].names, *CHANGE_ORDER)
    table = KeyedTable(
        versions.sparkSession,
        f"{root}/table",
        versions.schema,
        ["order_id"],
        CHANGE_ORDER,
    )
    return create_foreach_batch_job(versions, root, table.upsert, table.read)


def maintain_centroids(geolocation: DataFrame, root: str) -> StreamJob:
    """Incrementally update each zip prefix's centroid, along with the running sums and counts it is derived from.

    A stateful aggregation would open one state store per shuffle partition, and on a large cluster
    those would outnumber the zip prefixes.
    """
    sums = {"sample_count": lit(1).cast("bigint")}
    means = {}
    for axis, source_col in (
        ("latitude", "geolocation_lat"),
        ("longitude", "geolocation_lng"),
    ):
        sums[f"{axis}_sum"] = col(source_col).cast("double")
        sums[f"{axis}_count"] = isnotnull(source_col).cast("bigint")
        means[axis] = try_divide(f"{axis}_sum", f"{axis}_count")
    samples = project(
        geolocation, {"zip_prefix": "geolocation_zip_code_prefix", **sums}
    )
    table = KeyedTable(
        samples.sparkSession,
        f"{root}/table",
        samples.withColumns(means).schema,
        ["zip_prefix"],
    )

    def read_centroids() -> DataFrame:
        return table.read().select("zip_prefix", "sample_count", *means)

    return create_foreach_batch_job(
        samples, root, partial(table.accumulate, derived=means), read_centroids
    )
