"""Declared schemas of the marketplace's exports. All columns are nullable and no key constraints are enforced."""

from collections.abc import Mapping

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Schemas = Mapping[str, StructType]

_TEXT = StringType()
_INT = IntegerType()
_FLOAT = FloatType()
_DOUBLE = DoubleType()
# Timestamps have no time zone, so purchase dates always match those in the export.
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _build_change_log_schema(
    source_schema: StructType, **extra_cols: DataType
) -> StructType:
    columns = {field.name: field.dataType for field in source_schema}
    return _build_schema(
        change_id=LongType(),
        **columns,
        **extra_cols,
        changed_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
    )


# Column names, order and types of the seven exports. The "lenght" misspelling comes from the source data.
SOURCE_SCHEMAS = {
    "customers": _build_schema(
        customer_id=_TEXT,
        customer_unique_id=_TEXT,
        customer_zip_code_prefix=_INT,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    "sellers": _build_schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_INT,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    "products": _build_schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_name_lenght=_INT,
        product_description_lenght=_INT,
        product_photos_qty=_INT,
    ),
    "orders": _build_schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        order_status=_TEXT,
        order_purchase_timestamp=_TIMESTAMP,
    ),
    "order_items": _build_schema(
        order_id=_TEXT,
        order_item_id=_INT,
        product_id=_TEXT,
        seller_id=_TEXT,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    "translation": _build_schema(
        product_category_name=_TEXT, product_category_name_english=_TEXT
    ),
    "geolocation": _build_schema(
        geolocation_zip_code_prefix=_INT,
        geolocation_lat=_FLOAT,
        geolocation_lng=_FLOAT,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
}

# Change log table and key columns of each CDC source. Re-exported sources arrive as full snapshots, next_<source>.
CHANGE_LOGS = {
    "customers": ("customer_changes", ["customer_id"]),
    "orders": ("order_changes", ["order_id"]),
    "order_items": ("order_item_changes", ["order_id", "order_item_id"]),
}
REEXPORTED = ("sellers", "products", "geolocation")

TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "order_changes": _build_change_log_schema(SOURCE_SCHEMAS["orders"]),
    "customer_changes": _build_change_log_schema(
        SOURCE_SCHEMAS["customers"], is_deleted=BooleanType()
    ),
    "order_item_changes": _build_change_log_schema(
        SOURCE_SCHEMAS["order_items"], is_deleted=BooleanType()
    ),
    **{f"next_{name}": SOURCE_SCHEMAS[name] for name in REEXPORTED},
    "csv_files": _build_schema(file_name=_TEXT, source_name=_TEXT, csv_text=_TEXT),
    "archives": _build_schema(archive_name=_TEXT, zip_bytes=BinaryType()),
}

# Ordering columns for changes to the same row; the highest values identify the latest change.
CHANGE_ORDER = ("changed_at", "change_id")
