"""Streaming jobs that run until all available export files are processed.

Given the ``root`` of a previous run, a job processes only the files that have arrived since. Additional
``options``, such as ``maxFilesPerTrigger``, are passed to Spark's file source.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.config import QualityConfig
from starloom.sources.parquet import read_sources, read_table
from starloom.storage.workspace import new_temp_path
from starloom.streaming import ingest, sales
from starloom.streaming.monitor import monitor_order_changes
from starloom.streaming.order_lines import join_order_lines
from starloom.streaming.runtime import read_stream

_STATIC_SOURCES = [
    "orders",
    "customers",
    "sellers",
    "products",
    "translation",
    "geolocation",
]


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None, **options
) -> DataFrame:
    """Ingest each incoming customer file into a typed table exactly once."""
    root = root or new_temp_path(spark, "customer-files")
    files = read_stream(spark, data_dir, "csv_files", **options)
    return ingest.ingest_csv(files, "customers", root, bind="position").catch_up()


def stream_order_status(
    spark: SparkSession, data_dir: str, root: str | None = None, **options
) -> DataFrame:
    """Maintain the latest version of every order from a change stream."""
    root = root or new_temp_path(spark, "current-orders")
    return ingest.current_orders(
        read_stream(spark, data_dir, "order_changes", **options), root
    ).catch_up()


def stream_geolocation_centroids(
    spark: SparkSession, data_dir: str, root: str | None = None, **options
) -> DataFrame:
    """Update zip prefix centroids as geolocation samples arrive."""
    root = root or new_temp_path(spark, "centroids")
    return ingest.maintain_centroids(
        read_stream(spark, data_dir, "geolocation", **options), root
    ).catch_up()


def stream_fact_load(
    spark: SparkSession, data_dir: str, root: str | None = None, **options
) -> DataFrame:
    """Append to the sales fact table as order lines arrive."""
    root = root or new_temp_path(spark, "fact-load")
    lines = read_stream(spark, data_dir, "order_items", **options)
    job = sales.load_fact(lines, read_sources(spark, data_dir, _STATIC_SOURCES), root)
    return job.catch_up().select(
        *("order_id", "product_id", "category", "customer_unique_id", "seller_id"),
        *("purchase_date", "price", "freight_value"),
    )


def stream_top_categories(
    spark: SparkSession, data_dir: str, root: str | None = None, **options
) -> DataFrame:
    """Update each year's top ten categories as order lines arrive."""
    root = root or new_temp_path(spark, "top-categories")
    lines = read_stream(spark, data_dir, "order_items", **options)
    job = sales.top_categories(
        lines,
        read_sources(spark, data_dir, _STATIC_SOURCES),
        root,
        customer_match="person",
    )
    return job.catch_up()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None, **options
) -> DataFrame:
    """Update daily sales totals as orders arrive, with no cutoff for late data."""
    root = root or new_temp_path(spark, "daily-revenue")
    orders = read_stream(spark, data_dir, "orders", **options)
    return sales.daily_revenue(
        orders, read_table(spark, data_dir, "order_items"), root
    ).catch_up()


def stream_order_lines_join(
    spark: SparkSession, data_dir: str, root: str | None = None, **options
) -> DataFrame:
    """Run a stream-stream join of order lines and orders."""
    root = root or new_temp_path(spark, "order-lines")
    lines, orders = (
        read_stream(spark, data_dir, name, **options)
        for name in ("order_items", "orders")
    )
    return join_order_lines(lines, orders, root).catch_up()


def stream_dq_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None, **options
) -> DataFrame:
    """Count incoming order changes and their data quality check failures per day."""
    root = root or new_temp_path(spark, "monitor")
    changes = read_stream(spark, data_dir, "order_changes", **options)
    accepted_statuses = QualityConfig.from_mapping().accepted_order_status
    return monitor_order_changes(
        changes, read_table(spark, data_dir, "customers"), root, accepted_statuses
    ).catch_up()
