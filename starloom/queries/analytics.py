"""Business reports."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import customers, geography, products, revenue, sellers
from starloom.operators.centroids import geometric_medians
from starloom.sources.parquet import read_sources, read_table
from starloom.storage.sinks import write_table
from starloom.storage.workspace import new_temp_path

_SALES_SOURCES = ["order_items", "orders"]


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year, customer state and category, with all subtotals."""
    return revenue.revenue_cube(
        **read_sources(spark, data_dir, [*_SALES_SOURCES, "customers", "products"])
    )


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, year-to-date total and growth per category."""
    return revenue.monthly_trend(
        **read_sources(spark, data_dir, [*_SALES_SOURCES, "products"])
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and year."""
    return products.top_products(
        **read_sources(spark, data_dir, [*_SALES_SOURCES, "products"])
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue: the first 80%, the next 15% and the rest."""
    return products.abc_classes(read_table(spark, data_dir, "order_items"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in orders, with their lift."""
    return products.bought_together(read_table(spark, data_dir, "order_items"))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of categories ordered together."""
    return products.frequent_category_sets(
        **read_sources(spark, data_dir, ["order_items", "products"])
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's volume, reach, revenue, typical price and cancellations."""
    return sellers.scorecard(**read_sources(spark, data_dir, _SALES_SOURCES))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(
        **read_sources(spark, data_dir, [*_SALES_SOURCES, "customers"])
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly first-purchase cohort in each later month."""
    return customers.cohort_retention(
        **read_sources(spark, data_dir, ["orders", "customers"])
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per state from stored monthly sketches."""
    sketches = customers.build_monthly_buyer_sketches(
        **read_sources(spark, data_dir, ["orders", "customers"])
    )
    return customers.estimate_buyers_by_period(
        write_table(sketches, new_temp_path(spark, "buyer-summaries"))
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by merging person IDs that share an account, so each buyer is counted once."""
    return customers.resolve_customer_identities(
        **read_sources(spark, data_dir, ["customers", "customer_changes"])
    )


def state_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade flows from seller states to customer states."""
    return geography.state_trade_flows(
        **read_sources(spark, data_dir, [*_SALES_SOURCES, "customers", "sellers"])
    )


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight charges by the distance between seller and customer."""
    sources = read_sources(
        spark, data_dir, [*_SALES_SOURCES, "customers", "sellers", "geolocation"]
    )
    return geography.freight_by_distance(**sources)


def sellers_within_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sellers within 50 km of each customer area and the distance to the nearest one."""
    return geography.sellers_within_radius(
        **read_sources(spark, data_dir, ["customers", "sellers", "geolocation"])
    )


def robust_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip prefix's centroid as the geometric median of its samples, which is robust to outliers."""
    samples = read_table(spark, data_dir, "geolocation").withColumnRenamed(
        "geolocation_zip_code_prefix", "zip_prefix"
    )
    return geometric_medians(
        samples, "zip_prefix", "geolocation_lat", "geolocation_lng"
    )
