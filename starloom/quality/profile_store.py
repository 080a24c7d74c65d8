"""Store profiles as JSON reports, one directory per run, to track data quality over time."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.storage.files import is_file, list_names, read_json, write_json


def new_run_id() -> str:
    """Generate a unique run ID that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _schema_path(root: str, run_id: str) -> str:
    return f"{root}/{run_id}/_schema.json"


def save_profile(profile: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write a profile to ``<root>/<run_id>`` and read it back. An existing run is never overwritten."""
    spark = profile.sparkSession
    # A profile has one row per column, so it fits in a single small file.
    profile.repartition(1).write.mode("errorifexists").json(
        f"{root}/{run_id}", ignoreNullFields=False
    )
    write_json(spark, _schema_path(root, run_id), profile.schema.jsonValue())
    return read_profile(spark, root, run_id)


def read_profile(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Read a saved profile using its stored schema."""
    schema = read_json(spark, _schema_path(root, run_id))
    if schema is None:
        raise FileNotFoundError(f"{root} holds no finished profile of run {run_id}")
    return spark.read.schema(StructType.fromJson(schema)).json(
        f"{root}/{run_id}", mode="FAILFAST"
    )


def list_saved_runs(spark: SparkSession, root: str) -> list[str]:
    """List the IDs of runs with a fully written profile under ``root``, oldest first."""
    return [
        run_id
        for run_id in list_names(spark, root)
        if is_file(spark, _schema_path(root, run_id))
    ]
