"""Data quality checks, profiling and drift detection for the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.config import QualityConfig
from starloom.operators.sketches import find_heavy_hitters
from starloom.plans import rejects
from starloom.quality import addresses, anomalies, checks, drift, profiles
from starloom.quality.profile_store import new_run_id, save_profile
from starloom.quality.rules import Rule
from starloom.sources.parquet import (
    key_by_table_name,
    read_sources,
    read_table,
    table_name,
)
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.storage.workspace import new_temp_path

CATEGORICAL_COLUMNS = {
    "orders": ["order_status"],
    "customers": ["customer_city", "customer_state"],
    "sellers": ["seller_city", "seller_state"],
    "products": ["product_category_name"],
    "geolocation": ["geolocation_city", "geolocation_state"],
}


def _read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return key_by_table_name(read_sources(spark, data_dir, names or SOURCE_SCHEMAS))


def _load_default_rules() -> list[Rule]:
    return QualityConfig.from_mapping().all_rules()


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured checks on the sources and return a single report."""
    return checks.run_checks(_read_tables(spark, data_dir), _load_default_rules())


def dq_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting records."""
    tables = _read_tables(
        spark,
        data_dir,
        "customers",
        "sellers",
        "products",
        "orders",
        "order_items",
        "translation",
    )
    return checks.find_duplicate_keys(tables, _load_default_rules())


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with a null in any primary key column."""
    return checks.find_rows_with_nulls(
        read_table(spark, data_dir, "order_items"), ["order_id", "order_item_id"]
    )


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that have no parent row."""
    return checks.find_orphan_values(
        _read_tables(spark, data_dir), _load_default_rules()
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order statuses outside the accepted values, with their counts and first and last purchase times."""
    rule = QualityConfig.from_mapping().status_rule()
    violations = checks.find_unaccepted_values(
        read_table(spark, data_dir, "orders"), rule, "order_purchase_timestamp"
    )
    return violations.withColumnsRenamed(
        {"first_seen": "first_purchase", "last_seen": "last_purchase"}
    )


def dq_quarantine_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split orders into a clean table and a quarantine table with failure reasons, and return their union."""
    tables = _read_tables(spark, data_dir, "orders", "customers")
    root = root or new_temp_path(spark, "checked-orders")
    output_tables = checks.quarantine_rows(
        tables, table_name("orders"), _load_default_rules(), root
    )
    combined_df = (
        output_tables["clean"]
        .withColumn("failed_checks", lit(""))
        .unionByName(output_tables["quarantine"])
    )
    return combined_df.withColumn("quarantined", col("failed_checks") != "")


def revenue_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much join fan-out overstates each affected customer's revenue when matching by person."""
    sources = read_sources(
        spark, data_dir, ["order_items", "orders", "customers", "geolocation"]
    )
    return rejects.compute_revenue_fanout(**sources)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order lines with the person-matched fact by reporting line count and revenue after each join."""
    return rejects.build_revenue_bridge(
        read_sources(spark, data_dir), customer_match="person"
    )


def city_name_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardized city name per zip prefix."""
    return addresses.standardize_city_names(read_table(spark, data_dir, "geolocation"))


def address_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose state conflicts with the geolocation samples for their zip prefix."""
    return addresses.find_state_conflicts(
        **read_sources(spark, data_dir, ["customers", "geolocation"])
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose price is an outlier within their category."""
    return anomalies.price_outliers(
        **read_sources(spark, data_dir, ["order_items", "products"])
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order volume with the preceding four weeks and flag anomalies."""
    return anomalies.detect_daily_volume_anomalies(
        read_table(spark, data_dir, "orders")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders, products and sellers that each account for at least 0.5% of order lines."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "order_items"),
        ["order_id", "product_id", "seller_id"],
    )


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every column in the orders and order lines tables."""
    return profiles.exact_profile(
        _read_tables(spark, data_dir, "order_items", "orders")
    )


def profile_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exact profile of the orders and order lines to JSON and read it back."""
    return save_profile(
        profile_table(spark, data_dir), new_temp_path(spark, "profiles"), new_run_id()
    )


def profile_json_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append this run's statistics for the main tables to the saved JSON reports, and read them back."""
    tables = _read_tables(
        spark, data_dir, "order_items", "orders", "customers", "sellers", "products"
    )
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/source-profiles"
    return save_profile(profiles.basic_profile(tables), root, new_run_id())


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics, including dispersion and quartiles, for the large sources' numeric columns."""
    return profiles.profile_numeric_columns(
        _read_tables(spark, data_dir, "order_items", "products", "geolocation")
    )


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column for missing values, cardinality, lengths and formatting issues."""
    return profiles.profile_text_columns(_read_tables(spark, data_dir))


def profile_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column."""
    columns_by_table = {
        table_name(name): columns for name, columns in CATEGORICAL_COLUMNS.items()
    }
    return profiles.find_frequent_values(
        _read_tables(spark, data_dir, *CATEGORICAL_COLUMNS), columns_by_table
    )


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost profile of the order lines, with approximate distinct counts and quartiles."""
    return profiles.estimate_profile(
        _read_tables(spark, data_dir, "order_items")
    ).selectExpr(
        "column_name",
        "row_count",
        "null_count",
        "distinct_count AS distinct_estimate",
        *profiles.QUARTILES,
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which price and freight statistics drifted from 2017 to 2018."""
    sources = read_sources(spark, data_dir, ["order_items", "orders"])
    return drift.compute_amount_drift(
        **sources, old_year=2017, new_year=2018, root=new_temp_path(spark, "profiles")
    )


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the category mix of sales."""
    return drift.compute_category_mix_drift(
        **read_sources(spark, data_dir, ["order_items", "orders", "products"])
    )


def price_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each category's price distribution from 2017 to 2018."""
    sources = read_sources(spark, data_dir, ["order_items", "orders", "products"])
    return drift.compute_price_distribution_drift(
        **sources, old_year=2017, new_year=2018
    )
