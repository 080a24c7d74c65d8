"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss.

A temporary table is deleted when the ``work_scope`` that created it exits. Tables created outside
any scope are retained, because a DataFrame returned to the caller may read them at any later time.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.rows import Tables, get_tables_session
from starloom.storage.files import resolve_filesystem
from starloom.storage.sinks import write_table, write_tables

_scope_temp_dirs: ContextVar[list[str] | None] = ContextVar(
    "scope_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, registered with the innermost active scope."""
    path = f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    if (temp_dirs := _scope_temp_dirs.get()) is not None:
        temp_dirs.append(path)
    return path


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the temporary directories created in this scope. Consume results before exiting."""
    temp_dirs: list[str] = []
    token = _scope_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scope_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            fs, hadoop_path = resolve_filesystem(spark, temp_dir)
            fs.delete(hadoop_path, True)


def materialize_scoped(
    spark: SparkSession, purpose: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` as a temporary table and delete its intermediate tables."""
    path = new_temp_path(spark, purpose)
    with work_scope(spark):
        return write_table(build(), path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputation in a plan that reads them several times."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table so Spark can plan with accurate size statistics.

    Use for a join side that is usually small but derived from a large table. Spark would otherwise
    overestimate it and shuffle the other side before the actual size is known. Once materialized,
    it is broadcast if it is below the session's threshold and shuffle-joined otherwise.
    """
    return write_table(rows, new_temp_path(rows.sparkSession, purpose))


def materialize_all(tables: Tables, purpose: str) -> dict[str, DataFrame]:
    """Materialize several temporary tables concurrently."""
    return write_tables(tables, new_temp_path(get_tables_session(tables), purpose))
