"""Data quality checks for input CSV files, to run before or instead of a load that would mask their errors.

``files`` are rows of ``file_name``, ``source_name`` and ``csv_text``. Files whose source is not
declared in ``schemas`` are ignored.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count_if,
    explode,
    expr,
    lit,
    sha2,
    zeroifnull,
)

from starloom.functions.csv import split_lines
from starloom.functions.text import quoted
from starloom.operators.joins import skew_join
from starloom.operators.rows import Tables, single_row_df, union_all
from starloom.sources.csv import (
    declared_columns,
    split_into_blocks,
    add_file_headers,
    read_blocks,
)
from starloom.sources.schemas import Schemas
from starloom.storage.sinks import write_table
from starloom.storage.workspace import new_temp_path, materialize

log = logging.getLogger(__name__)


def filter_declared_files(files: DataFrame, schemas: Schemas) -> DataFrame:
    """Return the files whose source is declared in ``schemas``."""
    return files.where(col("source_name").isin(list(schemas)))


def _with_record_count(files: DataFrame) -> DataFrame:
    record_count = expr("bigint(size(array_remove(lines, '')) - int(lines[0] <> ''))")
    return files.withColumn("lines", expr(split_lines("csv_text"))).withColumn(
        "record_count", record_count
    )


def audit_headers(files: DataFrame, schemas: Schemas) -> DataFrame:
    """Report each file's missing columns, extra columns and record count.

    ``position_safe`` is true if binding by position maps every field to the correct column.
    """
    headers_df = _with_record_count(
        add_file_headers(filter_declared_files(files, schemas))
    )
    return headers_df.withColumn("declared", declared_columns(schemas)).selectExpr(
        "file_name",
        "source_name",
        "array_join(array_except(declared, header), ',') AS missing_columns",
        "array_join(filter(header, name -> NOT array_contains(declared, name)), ',') AS extra_columns",
        "slice(header, 1, size(declared)) = declared AS position_safe",
        "record_count",
    )


def list_files_left_out(headers: DataFrame, schemas: Schemas, path: str) -> DataFrame:
    """Write a report to ``path`` of the files skipped when binding by name, with their ``missing_columns``.

    ``headers`` may be blocks or the output of ``add_file_headers``.
    """
    missing = array_join(array_except(declared_columns(schemas), "header"), ",").alias(
        "missing_columns"
    )
    skipped_df = (
        headers.select("file_name", "source_name", missing)
        .where("missing_columns <> ''")
        .distinct()
    )
    report_df = write_table(skipped_df, path)
    if count := report_df.count():
        log.warning(
            "%d files lack a declared column and are left out; they are listed in %s",
            count,
            path,
        )
    return report_df


def parse_sources_from_blocks(
    blocks: DataFrame, schemas: Schemas, bind: str
) -> dict[str, DataFrame]:
    """Parse blocks from multiple sources into one typed DataFrame per source."""
    return {
        name: read_blocks(blocks.where(col("source_name") == name), schema, bind)
        for name, schema in schemas.items()
    }


def stage_files(files: DataFrame, schemas: Schemas) -> DataFrame:
    """Stage the files as blocks, partitioned by source so that reading one source doesn't scan the others."""
    blocks = split_into_blocks(filter_declared_files(files, schemas))
    return write_table(
        blocks,
        new_temp_path(files.sparkSession, "csv-blocks"),
        ["source_name"],
        rebalance=False,
    )


def summarize_sources(files: DataFrame, sources: Tables) -> DataFrame:
    """Count the files, rows, incomplete rows and null fields of each source loaded from ``files``."""
    source_names = list(sources)
    metric_inputs = [
        single_row_df(files.sparkSession).select(
            explode(lit(source_names)).alias("source_name")
        ),
        files.where(col("source_name").isin(source_names)).select(
            "source_name", lit(True).alias("is_file")
        ),
        *(
            df.select(lit(name).alias("source_name"), _nulls_per_row(df))
            for name, df in sources.items()
        ),
    ]
    return (
        union_all(metric_inputs, allow_missing=True)
        .groupBy("source_name")
        .agg(
            F.count("is_file").alias("file_count"),
            F.count("nulls").alias("row_count"),
            count_if(col("nulls") > 0).alias("incomplete_rows"),
            zeroifnull(F.sum("nulls")).alias("null_fields"),
        )
    )


def _nulls_per_row(df: DataFrame) -> Column:
    return expr(
        " + ".join(f"int({quoted(name)} IS NULL)" for name in df.columns)
    ).alias("nulls")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate another file of the same source, so their records would be loaded twice.

    Among identical files, the name that sorts first is the ``original_name``, and the others are returned
    with their ``record_count``. Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    digests = materialize(
        _with_record_count(files)
        .where("record_count > 0")
        .select(
            "file_name",
            "source_name",
            sha2("csv_text", 256).alias("digest"),
            "record_count",
        ),
        "file-digests",
    )
    originals = digests.groupBy("source_name", "digest").agg(
        F.min("file_name").alias("original_name")
    )
    duplicates = skew_join(digests, originals, ["source_name", "digest"]).where(
        "file_name <> original_name"
    )
    return duplicates.select(
        "file_name", "source_name", "original_name", "record_count"
    )
