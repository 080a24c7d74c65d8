"""Individual transformations of the model build, exposed so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates, numbers, text
from starloom.operators import rows
from starloom.operators.centroids import centroids
from starloom.operators.dimensions import resolve_keys, with_surrogate_key
from starloom.operators.joins import lookup
from starloom.plans import dimensions, facts, reports
from starloom.sources.parquet import read_sources, read_table

_LINE_SOURCES = ["order_items", "orders", "customers"]


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each account's person ID, city and state under shorter column names."""
    column_mapping = {
        "person_id": "customer_unique_id",
        "city": "customer_city",
        "state": "customer_state",
    }
    return rows.project(read_table(spark, data_dir, "customers"), column_mapping)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of person, city and state."""
    return rows.select_distinct(
        project_rename(spark, data_dir), ["person_id", "city", "state"]
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a deterministic surrogate key to each combination of person, city and state."""
    return with_surrogate_key(distinct_rows(spark, data_dir), "member_key")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop order lines with a null or NaN in any column."""
    complete_df, _ = rows.split_incomplete(read_table(spark, data_dir, "order_items"))
    return complete_df


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price plus freight for every order line."""
    lines = read_table(spark, data_dir, "order_items")
    return lines.select(
        "order_id", "order_item_id", numbers.line_total().alias("line_total")
    )


def purchase_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the purchase date of every order."""
    orders = read_table(spark, data_dir, "orders")
    return orders.select(
        "order_id", dates.event_date("order_purchase_timestamp").alias("purchase_date")
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, day and quarter from every order's purchase date."""
    return purchase_date(spark, data_dir).select(
        "order_id", *dates.calendar_parts("purchase_date")
    )


def translation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the English category names for every product, keeping products with no translation."""
    products = read_table(spark, data_dir, "products").select(
        "product_id", "product_category_name"
    )
    translation = read_table(spark, data_dir, "translation")
    return lookup(
        products,
        translation,
        "product_category_name",
        ["product_category_name_english"],
    )


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every product's English category as a display label."""
    label = text.normalize_label("product_category_name_english")
    return translation_lookup(spark, data_dir).select(
        "product_id", label.alias("category")
    )


def group_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each state's geolocation samples."""
    samples = read_table(spark, data_dir, "geolocation")
    return centroids(samples, "geolocation_state", "geolocation_lat", "geolocation_lng")


def geo_enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every account's geolocation key by zip prefix; unknown prefixes get a null key."""
    dim_geo = dimensions.dim_geolocation(read_table(spark, data_dir, "geolocation"))
    enriched_df = dimensions.add_geo_key(
        read_table(spark, data_dir, "customers"), "customer_zip_code_prefix", dim_geo
    )
    return enriched_df.select("customer_id", "customer_zip_code_prefix", "geo_key")


def order_lines_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their orders and customers."""
    return facts.order_lines(**read_sources(spark, data_dir, _LINE_SOURCES))


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order line's product, customer and seller business keys to surrogate keys (null if unmatched)."""
    dim_tables = dimensions.build_dimensions(read_sources(spark, data_dir))
    key_lookups = {
        business_key: dim_tables[name].select(
            business_key, dimensions.DIMENSION_KEYS[name]
        )
        for name, business_key in dimensions.BUSINESS_KEYS.items()
    }
    resolved_df = resolve_keys(order_lines_join(spark, data_dir), key_lookups)
    return resolved_df.select(
        "order_id", "order_item_id", "product_key", "customer_key", "seller_key"
    )


def date_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the date key for every order's purchase date."""
    orders = read_table(spark, data_dir, "orders")
    resolved_df = facts.resolve_date_key(
        orders, "order_purchase_timestamp", dimensions.dim_date(orders)
    )
    return resolved_df.select("order_id", "order_purchase_timestamp", "date_key")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fact rows to the date and product dimensions to add year and category."""
    sales = reports.star_join(
        facts.build_model(read_sources(spark, data_dir)), ["dim_date", "dim_product"]
    )
    return sales.select("order_id", "year", "category", "price", "freight_value")


def report_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2018 fact rows that have a category."""
    return reports.filter_report(star_join(spark, data_dir), 2018)


def revenue_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count and revenue by year and category."""
    return reports.aggregate_revenue(star_join(spark, data_dir), ["year", "category"])


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (year, category) pairs by revenue."""
    return rows.top_k(
        revenue_by_group(spark, data_dir),
        F.round("revenue", 2),
        10,
        ["year", "category"],
    )
