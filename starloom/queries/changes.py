"""Incremental loads and history queries built on the change logs, plus the development sample.

Given the ``root`` of a previous run, a load resumes that run if it was interrupted, then applies
any changes logged since.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.config import RefreshConfig
from starloom.operators.rows import Tables
from starloom.plans import (
    corrections,
    history,
    incremental,
    order_history,
    sampling,
    update,
)
from starloom.plans.dimensions import known_zips
from starloom.plans.refresh import has_sales, refresh_from_sources, store_dimensions
from starloom.plans.reports import star_join
from starloom.quality.drift import summarize_completeness_drift
from starloom.sources.parquet import read_sources, read_table
from starloom.sources.schemas import CHANGE_LOGS, REEXPORTED
from starloom.storage.workspace import new_temp_path

_FACT_DIMENSIONS = ["dim_product", "dim_customer", "dim_seller", "dim_date"]


def orders_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert late-arriving and updated orders and return the stored orders table."""
    root = root or new_temp_path(spark, "orders")
    batches = incremental.split_log_into_batches(
        read_table(spark, data_dir, "order_changes"), root, by_year=False
    )
    return incremental.upsert_orders(
        read_table(spark, data_dir, "orders"), batches, root
    )


def customers_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge yearly batches of updates and deletes and return the active accounts."""
    root = root or new_temp_path(spark, "accounts")
    batches = incremental.split_log_into_batches(
        read_table(spark, data_dir, "customer_changes"), root
    )
    return incremental.merge_accounts(
        read_table(spark, data_dir, "customers"), batches, root
    )


def dim_customer_incremental(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append new customer dimension members and return all members with their current and initial-load keys."""
    root = root or new_temp_path(spark, "dim-customer")
    table = incremental.append_customer_members(
        read_table(spark, data_dir, "customers"),
        incremental.split_log_into_batches(
            read_table(spark, data_dir, "customer_changes"), root, by_year=False
        ),
        known_zips(read_table(spark, data_dir, "geolocation")),
        root,
    )
    member_cols = [
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "zip_prefix",
    ]
    initial_df = table.read(batch=0).selectExpr(
        *member_cols, "false AS is_new", "customer_key AS earlier_key", "customer_key"
    )
    return initial_df.union(
        table.read_after(0).selectExpr(*member_cols, "true", "NULL", "customer_key")
    )


def fact_incremental_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load sales partitioned by month, applying yearly batches of late-arriving and corrected orders."""
    sources = read_sources(spark, data_dir, ["order_items", "orders"])
    root = root or new_temp_path(spark, "monthly-sales")
    batches = incremental.split_log_into_batches(
        read_table(spark, data_dir, "order_changes"), root
    )
    return incremental.load_monthly_sales(**sources, batches=batches, root=root).read()


def fact_order_line_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply yearly batches of order line inserts, updates and deletes and return the stored sales fact."""
    root = root or new_temp_path(spark, "corrected-sales")
    batches = incremental.split_log_into_batches(
        read_table(spark, data_dir, "order_item_changes"), root
    )
    model = corrections.apply_line_corrections(
        read_sources(spark, data_dir), batches, root, customer_match="person"
    )
    return star_join(model, _FACT_DIMENSIONS).select(
        *(
            "order_id",
            "order_item_id",
            "product_id",
            "category",
            "customer_unique_id",
            "seller_id",
        ),
        *("purchase_date", "price", "freight_value", "last_change_id"),
    )


def _read_change_logs(spark: SparkSession, data_dir: str) -> Tables:
    return {
        source: read_table(spark, data_dir, log_table)
        for source, (log_table, _) in CHANGE_LOGS.items()
    }


def _read_updated_sources(spark: SparkSession, data_dir: str) -> Tables:
    """Read the sources with the next export and the change logs applied."""
    reexported = {
        name: read_table(spark, data_dir, f"next_{name}") for name in REEXPORTED
    }
    return update.apply_change_logs(
        read_sources(spark, data_dir) | reexported, _read_change_logs(spark, data_dir)
    )


def star_incremental_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored model from the change logs and the next export, and return its sales."""
    root = root or new_temp_path(spark, "model")
    if not has_sales(spark, root):
        refresh_from_sources(
            read_sources(spark, data_dir),
            RefreshConfig(data_dir, root, "parquet", customer_match="person"),
        )
    model = update.update_model(
        _read_updated_sources(spark, data_dir), _read_change_logs(spark, data_dir), root
    )
    return star_join(model, _FACT_DIMENSIONS).select(
        *("order_id", "product_id", "category"),
        *("customer_unique_id", "customer_city", "customer_state", "customer_zip"),
        *(
            "seller_id",
            "seller_city",
            "seller_state",
            "seller_zip",
            "purchase_date",
            "price",
            "freight_value",
        ),
    )


def dimension_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the dimension members added or removed by the change logs and the next export."""
    root = root or new_temp_path(spark, "dimensions")
    previous_dims = store_dimensions(read_sources(spark, data_dir), f"{root}/earlier")
    return update.diff_dimensions(
        previous_dims,
        store_dimensions(_read_updated_sources(spark, data_dir), f"{root}/later"),
    )


def refresh_source_drift(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh before and after the source updates, and flag columns whose completeness or mean drifted."""
    root = root or new_temp_path(spark, "model")
    config = RefreshConfig(data_dir, root, "parquet", profiling_path=f"{root}/profiles")
    refresh_from_sources(read_sources(spark, data_dir), config)
    drift = refresh_from_sources(
        _read_updated_sources(spark, data_dir), config
    ).source_drift
    return summarize_completeness_drift(drift).withColumnRenamed(
        "table_name", "source_name"
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each account with its validity period (SCD Type 2)."""
    return history.build_account_history(
        **read_sources(spark, data_dir, ["customers", "customer_changes"])
    )


def orders_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its account's person and address as of the purchase time."""
    return history.join_address_as_of_purchase(
        **read_sources(spark, data_dir, ["orders", "customers", "customer_changes"])
    )


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first timestamp of each milestone and the delivery duration for each changed order."""
    return order_history.build_order_milestones(
        read_table(spark, data_dir, "order_changes")
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each status transition in the change log."""
    return order_history.count_status_transitions(
        read_table(spark, data_dir, "order_changes")
    )


def order_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed orders in each status at the end of each day."""
    return order_history.build_status_snapshot(
        read_table(spark, data_dir, "order_changes")
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue before and after applying late-arriving and corrected orders."""
    sources = read_sources(spark, data_dir, ["order_items", "orders", "order_changes"])
    return order_history.revenue_restatement(**sources)


def consistent_sample(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of orders with their related rows, and count the sampled rows per order."""
    sample = sampling.write_sample(
        read_sources(spark, data_dir), root or new_temp_path(spark, "sample")
    )
    return sampling.compute_order_sizes(sample["orders"], sample["order_items"])
