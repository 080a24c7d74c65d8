"""Load the declared sources by name, with the same schemas regardless of input format."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.config import RefreshConfig
from starloom.operators.rows import empty_df, union_all
from starloom.sources.archives import read_archives, unpack_incrementally
from starloom.sources.csv import read_csv, read_csv_texts
from starloom.sources.deliveries import (
    list_files_left_out,
    parse_sources_from_blocks,
    stage_files,
)
from starloom.sources.schemas import SOURCE_SCHEMAS, TABLE_SCHEMAS, Schemas
from starloom.storage.files import exists
from starloom.storage.sinks import run_concurrently, write_tables
from starloom.storage.workspace import new_temp_path, work_scope, materialize_all

log = logging.getLogger(__name__)


class MissingSourceError(RuntimeError):
    """Raised when a required source is missing from the input."""


def load_sources(
    spark: SparkSession, config: RefreshConfig, schemas: Schemas = SOURCE_SCHEMAS
) -> dict[str, DataFrame]:
    """Load each source in ``schemas`` from the configured location.

    A missing source is empty if optional and raises ``MissingSourceError`` otherwise.
    Text is parsed once, into typed temporary tables. When delivered files are bound by name, those with
    missing columns are listed in ``<output_path>/files_left_out``.
    """
    if config.source_format in ("csv", "parquet"):
        sources = {
            name: _read_source(spark, config, name, schema)
            for name, schema in schemas.items()
        }
        return (
            sources
            if config.source_format == "parquet"
            else materialize_all(sources, "typed-sources")
        )
    typed_path = new_temp_path(spark, "typed-sources")
    with work_scope(spark):
        blocks = _stage_source_blocks(spark, config, schemas)
        checks = [partial(_check_sources_present, blocks, config, schemas)]
        if config.bind == "name":
            checks.append(
                partial(
                    list_files_left_out,
                    blocks,
                    schemas,
                    f"{config.output_path}/files_left_out",
                )
            )
        parse_and_write = partial(
            write_tables,
            parse_sources_from_blocks(blocks, schemas, config.bind),
            typed_path,
        )
        return run_concurrently(spark, parse_and_write, *checks)[0]


def _check_sources_present(
    blocks: DataFrame, config: RefreshConfig, schemas: Schemas
) -> None:
    present_sources = {
        row.source_name for row in blocks.select("source_name").distinct().collect()
    }
    for name in schemas:
        if name not in present_sources:
            _report_missing(config, name, config.source_path)


def _report_missing(config: RefreshConfig, name: str, path: str) -> None:
    if name not in config.optional_sources:
        raise MissingSourceError(f"source {name} not found at {path}")
    log.warning("Source %s was not found at %s and counts as empty", name, path)


def _read_source(
    spark: SparkSession, config: RefreshConfig, name: str, schema: StructType
) -> DataFrame:
    """Read a source from its own path as typed rows or, for ``csv_parts``, as raw file contents."""
    path = f"{config.source_path}/{config.file_of(name)}"
    if not exists(spark, path):
        _report_missing(config, name, path)
        return empty_df(spark, schema)
    if config.source_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    if config.source_format == "csv_parts":
        return read_csv_texts(spark, path, name)
    return read_csv(spark, path, schema, config.bind, config.time_format)


def _stage_source_blocks(
    spark: SparkSession, config: RefreshConfig, schemas: Schemas
) -> DataFrame:
    """Stage and return the blocks of all input files, partitioned by source."""
    file_schema = TABLE_SCHEMAS["csv_files"]
    if config.source_format == "csv_parts":
        return stage_files(
            union_all(
                _read_source(spark, config, name, file_schema) for name in schemas
            ),
            schemas,
        )
    if config.source_format == "csv_table":
        return stage_files(
            spark.read.schema(file_schema).parquet(config.source_path), schemas
        )
    if config.source_format == "zip_table":
        archives = spark.read.schema(TABLE_SCHEMAS["archives"]).parquet(
            config.source_path
        )
    else:
        archives = read_archives(spark, config.source_path)
    members = {name: config.file_of(name) for name in schemas}
    return unpack_incrementally(
        archives, members, config.staging_path or f"{config.output_path}/staging"
    )
