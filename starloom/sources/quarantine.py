"""Load input CSV files, quarantining malformed records that would otherwise silently produce nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from starloom.functions.csv import parse_field, unquote
from starloom.sources.csv import (
    bind_records,
    explode_block_records,
    declared_columns,
    split_into_blocks,
    header_positions,
)
from starloom.sources.deliveries import filter_declared_files
from starloom.sources.schemas import Schemas
from starloom.storage.sinks import write_table, write_tables
from starloom.storage.workspace import new_temp_path, work_scope

QUARANTINE = "quarantine"


def validate_records(blocks: DataFrame, schemas: Schemas) -> DataFrame:
    """Validate each record against its file's header and add a failure ``reason``, which is null if valid.

    Reasons, in order of precedence: ``too_few_fields``, ``too_many_fields`` and ``bad_value``. For
    ``bad_value``, ``column_name`` holds the leftmost unparsable column.
    """
    reason = (
        when(size("fields") < size("header"), "too_few_fields")
        .when(size("fields") > size("header"), "too_many_fields")
        .when(col("bad_place") > 0, "bad_value")
    )
    return (
        explode_block_records(blocks.withColumn("types", _header_types(schemas)))
        .withColumn("bad_place", _first_invalid_position(schemas))
        .withColumn("reason", reason)
        .withColumn(
            "column_name",
            expr("if(reason = 'bad_value', get(header, bad_place - 1), NULL)"),
        )
        .drop("types", "bad_place")
    )


def _header_types(schemas: Schemas) -> Column:
    """Return the declared type of each header column, or null for an undeclared column."""
    types = {
        f"{name}/{field.name}": field.dataType.simpleString()
        for name in schemas
        for field in schemas[name]
    }
    type_map = map_from_arrays(lit(list(types)), lit(list(types.values())))
    return transform(
        "header",
        lambda name: try_element_at(type_map, concat_ws("/", "source_name", name)),
    )


def _first_invalid_position(schemas: Schemas) -> Column:
    """Return the one-based position of the first non-empty field that fails to parse as its type, or 0 if none."""
    text = unquote("field")
    dtypes = {field.dataType for schema in schemas.values() for field in schema} - {
        StringType()
    }
    conditions = sorted(
        f"kind = '{dtype.simpleString()}' AND {parse_field(text, dtype)} IS NULL"
        for dtype in dtypes
    )
    is_invalid = (
        f"(kind, field) -> ({' OR '.join(conditions) or 'false'}) AND {text} <> ''"
    )
    return expr(f"int(array_position(zip_with(types, fields, {is_invalid}), true))")


def load_with_quarantine(
    files: DataFrame, schemas: Schemas, root: str
) -> dict[str, DataFrame]:
    """Write valid records to ``<root>/<source>`` and invalid records to ``<root>/quarantine``.

    The files are validated once, into a staging table partitioned by destination.
    Returns the written tables by name.
    """
    blocks = split_into_blocks(filter_declared_files(files, schemas)).withColumn(
        "places", header_positions(declared_columns(schemas))
    )
    validated_df = validate_records(blocks, schemas).selectExpr(
        f"if(reason IS NULL, source_name, '{QUARANTINE}') AS destination",
        "if(reason IS NULL, struct(places, fields), NULL) AS sound",
        "if(reason IS NULL, NULL, struct(file_name, line_no, reason, column_name, line AS raw_line)) AS faulty",
    )
    with work_scope(files.sparkSession):
        staging_path = new_temp_path(files.sparkSession, "checked-records")
        staged_df = write_table(
            validated_df, staging_path, ["destination"], rebalance=False
        )

        def read_partition(destination: str, struct_col: str) -> DataFrame:
            return staged_df.where(col("destination") == destination).select(
                f"{struct_col}.*"
            )

        tables = {
            name: bind_records(read_partition(name, "sound"), schema)
            for name, schema in schemas.items()
        }
        return write_tables(
            {**tables, QUARANTINE: read_partition(QUARANTINE, "faulty")}, root
        )
