"""Parquet sinks that return DataFrames backed by the written files."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.text import quoted
from starloom.operators.rows import Tables, get_tables_session

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8


def overwrite_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the entire Parquet table at ``path``, regardless of the session's partition overwrite mode."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back.

    A partitioned table is rebalanced first: a small partition gets one file instead of one per
    task, and a skewed partition is split across several tasks. With few partitions and evenly
    distributed rows, pass ``rebalance=False`` to avoid that shuffle.
    """
    overwrite_parquet(
        rows.hint("rebalance", *partition_by) if partition_by and rebalance else rows,
        path,
        partition_by,
    )
    return read_stored(rows.sparkSession, path, rows.schema)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a known schema, keeping partition columns in their declared positions."""
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def serialize_schemas(tables: Tables) -> dict[str, dict]:
    """Serialize table schemas to JSON values, for use by ``read_tables_with_schemas`` in a later run."""
    return {name: table.schema.jsonValue() for name, table in tables.items()}


def read_tables_with_schemas(
    spark: SparkSession, root: str, schemas: Mapping[str, dict]
) -> dict[str, DataFrame]:
    """Read the tables under ``root`` using their serialized schemas."""
    return {
        name: read_stored(spark, f"{root}/{name}", StructType.fromJson(schema))
        for name, schema in schemas.items()
    }


def write_tables(
    tables: Tables, root: str, partition_by: Mapping[str, Sequence[str]] | None = None
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<root>/<name>`` and read them back."""
    partition_cols = partition_by or {}
    writes = [
        partial(write_table, df, f"{root}/{name}", partition_cols.get(name, ()))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(get_tables_session(tables), *writes)))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
