"""Read CSV files with headers using a declared schema. Types are never inferred, and invalid fields become null.

``read_csv`` uses Spark's splittable reader and suits files of any size that share one layout.

Files with differing layouts, or stored as table cells or archive members, are read as *blocks*:
rows with a ``file_name``, its ``source_name``, the file's ``header``, a bounded chunk of its ``lines``
and the ``first_line_no`` of that chunk. Blocks are distributed across the cluster, so one large file is
parsed by many tasks. Every file has at least one block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    from_json,
    lit,
    map_from_arrays,
    nullif,
    to_json,
    transform,
    try_element_at,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starloom.functions.csv import (
    header_names,
    parse_field,
    split_fields,
    split_lines,
    unquote,
)
from starloom.functions.text import quoted

BINDINGS = ("name", "position")

_BLOCK_LINES = 2000


def _check_binding(bind: str) -> None:
    if bind not in BINDINGS:
        raise ValueError(f"bind must be one of {BINDINGS}, not {bind!r}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bind: str = "name",
    time_format: str | None = None,
) -> DataFrame:
    """Read the CSV files at ``path``, which may be a file, directory or glob pattern.

    When binding by ``name``, the files must share a header with every declared column, or the read fails.
    When binding by ``position``, the header is skipped, so an inserted column silently shifts those after it.

    Values may use any format that Spark can cast, such as ISO timestamps with fractional seconds. Time zone
    suffixes are ignored for ``TIMESTAMP_NTZ`` columns. For other timestamp formats, pass a Spark datetime
    pattern as ``time_format``.
    """
    _check_binding(bind)
    reader = spark.read.options(header=True, escape='"')
    if bind == "position":
        raw_df = reader.schema(
            StructType([StructField(name, StringType()) for name in schema.names])
        ).csv(path)
    else:
        raw_df = reader.option("enforceSchema", False).csv(path)
        if missing_columns := [
            name for name in schema.names if name not in raw_df.columns
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return raw_df.select(
        *(_cast(field, time_format).alias(field.name) for field in schema)
    )


def _cast(field: StructField, time_format: str | None) -> Column:
    text = nullif(quoted(field.name), lit(""))
    if time_format and isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        # Unlike to_timestamp_ntz, the JSON parser returns null for an invalid timestamp.
        json_options = {
            "timestampFormat": time_format,
            "timestampNTZFormat": time_format,
        }
        return from_json(to_json(array(text)), ArrayType(field.dataType), json_options)[
            0
        ]
    return text.try_cast(field.dataType)


def read_csv_texts(
    spark: SparkSession, path: str, source_name: str, stream: bool = False
) -> DataFrame:
    """Read whole files, each under 2 GB, as rows of ``file_name``, ``source_name`` and ``csv_text``."""
    text_df = (spark.readStream if stream else spark.read).text(path, wholetext=True)
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        lit(source_name).alias("source_name"),
        col("value").alias("csv_text"),
    )


def add_file_headers(files: DataFrame) -> DataFrame:
    """Add a ``header`` column with the column names parsed from the first line of ``csv_text``."""
    first_line = r"regexp_replace(substring_index(csv_text, '\n', 1), r'\r\z', '')"
    return files.withColumn("header", expr(header_names(first_line)))


def split_into_blocks(files: DataFrame, block_lines: int = _BLOCK_LINES) -> DataFrame:
    """Split rows of ``file_name``, ``source_name`` and ``csv_text`` into blocks."""
    starts_sql = f"sequence(2, greatest(size(all_lines), 2), {block_lines})"
    block_sql = f"struct(bigint(start) AS first_line_no, slice(all_lines, start, {block_lines}) AS lines)"
    blocks = (
        add_file_headers(files)
        .withColumn("all_lines", expr(split_lines("csv_text")))
        .selectExpr(
            "file_name",
            "source_name",
            "header",
            f"inline(transform({starts_sql}, start -> {block_sql}))",
        )
    )
    return repartition_blocks(blocks)


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Distribute blocks evenly across partitions, regardless of file size."""
    if blocks.isStreaming:
        return blocks.repartition("file_name", "first_line_no")
    return blocks.hint("rebalance", "file_name", "first_line_no")


def explode_block_records(blocks: DataFrame) -> DataFrame:
    """Return one row per non-empty line, with its block's columns, ``line_no``, ``line`` and raw ``fields``."""
    block_cols = [
        name for name in blocks.columns if name not in ("lines", "first_line_no")
    ]
    lines = blocks.selectExpr(
        *block_cols, "first_line_no", "posexplode(lines) AS (place, line)"
    ).where("line <> ''")
    return lines.selectExpr(
        *block_cols,
        "first_line_no + place AS line_no",
        "line",
        f"{split_fields('line')} AS fields",
    )


def header_positions(column_names: Column) -> Column:
    """Return the zero-based index of each column name's first occurrence in ``header``, or -1 if it is missing."""
    return transform(
        column_names, lambda name: array_position("header", name).cast("int") - 1
    )


def bind_records(
    records: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then parse each schema column from ``fields`` using its index in ``places``."""
    names = [quoted(name) for name in schema.names]
    raw_df = records.selectExpr(
        *keep,
        *(
            f"get(fields, places[{index}]) AS {name}"
            for index, name in enumerate(names)
        ),
    )
    typed_df = _cast_to_schema(
        raw_df.selectExpr(*keep, *(f"{unquote(name)} AS {name}" for name in names)),
        schema,
        keep,
    )
    # The generator blocks predicate pushdown, which would split and parse the line again for each filter term.
    return typed_df.selectExpr("inline(array(struct(*)))")


def _cast_to_schema(
    raw_df: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    cast_exprs = (
        f"{parse_field(quoted(field.name), field.dataType)} AS {quoted(field.name)}"
        for field in schema
    )
    return raw_df.selectExpr(*keep, *cast_exprs)


def read_blocks(
    blocks: DataFrame, schema: StructType, bind: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse one source's blocks into typed records. Binding by name skips files with missing columns."""
    _check_binding(bind)
    if bind == "name":
        indexed_df = blocks.withColumn(
            "places", header_positions(lit(schema.names))
        ).where("array_min(places) >= 0")
    else:
        indexed_df = blocks.withColumn("places", lit(list(range(len(schema)))))
    return bind_records(explode_block_records(indexed_df), schema, keep)


def declared_columns(schemas: Mapping[str, StructType]) -> Column:
    """Return the declared column names for each row's ``source_name``, or null for an unknown source."""
    column_map = map_from_arrays(
        lit(list(schemas)), array(*(lit(schema.names) for schema in schemas.values()))
    )
    return try_element_at(column_map, col("source_name"))
