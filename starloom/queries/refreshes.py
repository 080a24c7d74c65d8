"""Full refreshes of the stored model from each source format."""

from pyspark.sql import DataFrame, SparkSession

from starloom.config import QualityConfig, RefreshConfig
from starloom.operators.rows import row_counts
from starloom.plans.refresh import RefreshResult, has_sales, refresh, store_dimensions
from starloom.plans.reports import compute_category_revenue
from starloom.plans.validation import summarize_checks
from starloom.sources.parquet import read_sources, table_path
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.storage.workspace import new_temp_path


def _refresh(
    spark: SparkSession, source_path: str, root: str | None, **settings
) -> RefreshResult:
    return refresh(
        spark,
        RefreshConfig(source_path, root or new_temp_path(spark, "model"), **settings),
    )


def star_refresh_from_archives(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the model from zipped CSV files and return the top ten categories of 2018."""
    archives_path = table_path(data_dir, "archives")
    return _refresh(
        spark,
        archives_path,
        root,
        source_format="zip_table",
        bind="position",
        customer_match="person",
    ).report


def star_refresh_corrected(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the model from CSV files and return revenue by year and category.

    Fields are mapped to columns by name, and sales are matched to the ordering account's address.
    """
    root = root or new_temp_path(spark, "model")
    result = _refresh(
        spark,
        table_path(data_dir, "csv_files"),
        root,
        source_format="csv_table",
        # The initial load may have missing sources, but an incomplete delivery must not overwrite existing sales.
        optional_sources=[] if has_sales(spark, root) else list(SOURCE_SCHEMAS),
        bind="name",
        customer_match="address",
    )
    return compute_category_revenue(result.model)


def star_pipeline(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the model from the Parquet exports with default settings and return the category report."""
    return _refresh(spark, data_dir, root, source_format="parquet").report


def star_model_write(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the six model tables and return their stored row counts."""
    return row_counts(
        _refresh(
            spark, data_dir, root, source_format="parquet", customer_match="person"
        ).model
    )


def validated_star_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write, validate and profile the model, and return the validation report."""
    root = root or new_temp_path(spark, "model")
    result = _refresh(
        spark,
        data_dir,
        root,
        source_format="parquet",
        customer_match="person",
        quality=QualityConfig.from_mapping({"rules": []}),
        profiling_path=f"{root}/profiles",
    )
    return summarize_checks(result.checks)


def parquet_model_sink(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the model and read back the sales fact table."""
    return _refresh(spark, data_dir, root, source_format="parquet").model["fact_sales"]


def dimension_row_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the five dimensions for reuse and return their row counts."""
    return row_counts(
        store_dimensions(
            read_sources(spark, data_dir), root or new_temp_path(spark, "model")
        )
    )
