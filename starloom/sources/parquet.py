"""Read exports from a directory of Parquet tables named ``shop_<name>.parquet``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.schemas import SOURCE_SCHEMAS, TABLE_SCHEMAS


def table_name(name: str) -> str:
    """Return an export's table name, as used in storage and reports."""
    return f"shop_{name}"


def table_file(name: str) -> str:
    """Return the name of an export's Parquet file or directory."""
    return f"{table_name(name)}.parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an export under ``data_dir``."""
    return f"{data_dir}/{table_file(name)}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sources(
    spark: SparkSession, data_dir: str, names: Iterable[str] = SOURCE_SCHEMAS
) -> dict[str, DataFrame]:
    """Read the named exports, defaulting to the seven sources of the star schema."""
    return {name: read_table(spark, data_dir, name) for name in names}


def key_by_table_name(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the sources keyed by their stored table names."""
    return {table_name(name): df for name, df in sources.items()}
