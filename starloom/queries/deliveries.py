"""Queries that read and validate delivered CSV files and ZIP archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.sources import deliveries
from starloom.sources.archives import extract_archive_blocks, audit_archives
from starloom.sources.csv import split_into_blocks, add_file_headers, read_blocks
from starloom.sources.parquet import read_table
from starloom.sources.quarantine import QUARANTINE, load_with_quarantine
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.storage.workspace import new_temp_path


def _read_source_files(
    spark: SparkSession, data_dir: str, source_name: str
) -> DataFrame:
    return read_table(spark, data_dir, "csv_files").where(
        col("source_name") == source_name
    )


def csv_scan_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order line files, mapping fields to columns by position."""
    blocks = split_into_blocks(_read_source_files(spark, data_dir, "order_items"))
    return read_blocks(
        blocks, SOURCE_SCHEMAS["order_items"], "position", keep=["file_name"]
    )


def csv_scan_by_name(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse the order files, mapping fields to columns by each file's header."""
    files = _read_source_files(spark, data_dir, "orders")
    root = root or new_temp_path(spark, "delivery")
    deliveries.list_files_left_out(
        add_file_headers(files), SOURCE_SCHEMAS, f"{root}/files_left_out"
    )
    return read_blocks(
        split_into_blocks(files), SOURCE_SCHEMAS["orders"], "name", keep=["file_name"]
    )


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, record and null counts for each of the seven delivered sources."""
    files = read_table(spark, data_dir, "csv_files")
    sources = deliveries.parse_sources_from_blocks(
        deliveries.stage_files(files, SOURCE_SCHEMAS), SOURCE_SCHEMAS, "position"
    )
    return deliveries.summarize_sources(files, sources)


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between each delivered file's header and its declared schema."""
    return deliveries.audit_headers(
        read_table(spark, data_dir, "csv_files"), SOURCE_SCHEMAS
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the valid records per source, and return the quarantined records with their location and reason."""
    files = read_table(spark, data_dir, "csv_files")
    return load_with_quarantine(
        files, SOURCE_SCHEMAS, root or new_temp_path(spark, "sources")
    )[QUARANTINE]


def csv_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files resent under a new name, which would create duplicate records if loaded."""
    return deliveries.find_duplicate_files(read_table(spark, data_dir, "csv_files"))


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the geolocation samples from all delivered archives."""
    blocks = extract_archive_blocks(
        read_table(spark, data_dir, "archives"), {"geolocation": "geolocation.csv"}
    )
    return read_blocks(
        blocks, SOURCE_SCHEMAS["geolocation"], "position", keep=["archive_name"]
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is readable, with its contents and expected record counts."""
    return audit_archives(
        read_table(spark, data_dir, "archives"),
        [f"{name}.csv" for name in SOURCE_SCHEMAS],
    )
