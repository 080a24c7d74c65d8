"""Static reference tables that are persisted once and joined with every batch."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.rows import Tables
from starloom.storage.files import read_json, write_json
from starloom.storage.lookups import candidates_for, write_for_lookups
from starloom.storage.sinks import (
    serialize_schemas,
    read_tables_with_schemas,
    run_concurrently,
    write_table,
)
from starloom.storage.workspace import work_scope


def standing_tables(
    spark: SparkSession,
    root: str,
    build_tables: Callable[[], Tables],
    lookup_keys: Mapping[str, str],
) -> dict[str, DataFrame]:
    """Load the static tables, building and persisting them on the job's first run.

    Tables in ``lookup_keys`` (``{table: key}``) are optimized for key lookups. Batches never recompute
    the tables, and a restarted job sees identical rows and keys.
    """
    tables_dir = f"{root}/standing_tables"
    schemas_path = f"{tables_dir}/schemas.json"

    def write_static_table(name: str, df: DataFrame) -> DataFrame:
        path = f"{tables_dir}/{name}"
        return (
            write_for_lookups(df, lookup_keys[name], path)
            if name in lookup_keys
            else write_table(df, path)
        )

    schemas = read_json(spark, schemas_path)
    if schemas is None:
        with work_scope(spark):
            tables = build_tables()
            written_tables = run_concurrently(
                spark, *(partial(write_static_table, *item) for item in tables.items())
            )
        schemas = serialize_schemas(dict(zip(tables, written_tables)))
        write_json(spark, schemas_path, schemas)
    return read_tables_with_schemas(spark, tables_dir, schemas)


def prune_static_tables(
    tables: Tables, lookup_keys: Mapping[str, str], batch_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the static tables, pruning those in ``lookup_keys`` to the batch's keys plus a few false positives."""
    key_columns = sorted(set(lookup_keys.values()))
    filter_builders = (partial(candidates_for, batch_df, key) for key in key_columns)
    filters_by_key = dict(
        zip(key_columns, run_concurrently(batch_df.sparkSession, *filter_builders))
    )
    return {
        **tables,
        **{
            name: filters_by_key[key](tables[name]) for name, key in lookup_keys.items()
        },
    }
