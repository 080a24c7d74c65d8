"""Star schema tables and the reports built on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.dimensions import (
    DimensionSpec,
    attach_key,
    build_dimension,
    members_with_inferred,
)
from starloom.operators.rows import union_all
from starloom.plans import dimensions, facts, rejects, reports
from starloom.plans.exports import build_wide_sales_from_sources
from starloom.plans.naming import rename_to_portuguese
from starloom.plans.weighted import top_categories_from_sources
from starloom.sources.parquet import read_sources, read_table
from starloom.storage.sinks import write_table
from starloom.storage.workspace import new_temp_path

ORDER_STATUS = DimensionSpec(
    "dim_order_status", "orders", {"order_status": "order_status"}, "status_key"
)

REVENUE_BY_SELLER_STATE = """
    SELECT s.seller_state, d.year, d.quarter,
           count(*) AS line_count,
           count(DISTINCT f.order_id) AS order_count,
           sum(f.price + f.freight_value) AS revenue
    FROM fact_sales f JOIN dim_seller s USING (seller_key) JOIN dim_date d USING (date_key)
    GROUP BY ALL
"""

MONTHLY_SALES_IN_PORTUGUESE = """
    SELECT ano, mes, estado_cliente, count(*) AS itens, sum(preco + valor_frete) AS faturamento
    FROM fato_vendas JOIN dim_cliente USING (id_cliente) JOIN dim_tempo USING (id_tempo)
    GROUP BY ALL
"""

_ENRICHED_SALES_COLUMNS = (
    *("order_id", "product_id", "category"),
    *("customer_unique_id", "customer_city", "customer_state", "customer_zip"),
    *("seller_id", "seller_city", "seller_state", "seller_zip"),
    *("purchase_date", "price", "freight_value"),
    *facts.FACT_KEYS,
)


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geolocation dimension, with one centroid per zip prefix."""
    return dimensions.dim_geolocation(read_table(spark, data_dir, "geolocation"))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with one row per person and address."""
    zips = dimensions.known_zips(read_table(spark, data_dir, "geolocation"))
    return dimensions.dim_customer(read_table(spark, data_dir, "customers"), zips)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with one row per product and English category label."""
    return dimensions.dim_product(
        **read_sources(spark, data_dir, ["products", "translation"])
    )


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension, with one row per seller and address."""
    zips = dimensions.known_zips(read_table(spark, data_dir, "geolocation"))
    return dimensions.dim_seller(read_table(spark, data_dir, "sellers"), zips)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per distinct order date."""
    return dimensions.dim_date(read_table(spark, data_dir, "orders"))


def custom_dimension(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and write an order status dimension from its spec, and add its surrogate key to every order."""
    orders = read_table(spark, data_dir, ORDER_STATUS.source)
    root = root or new_temp_path(spark, "model")
    dim_status = write_table(
        build_dimension(orders, ORDER_STATUS), f"{root}/{ORDER_STATUS.name}"
    )
    return attach_key(
        orders.select("order_id", "order_status"), dim_status, ORDER_STATUS
    )


def inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and seller members, with inferred placeholders for IDs found only in order lines."""
    sources = read_sources(spark, data_dir, ["order_items", "products", "sellers"])
    members = {
        name: members_with_inferred(
            sources[f"{name}s"], sources["order_items"], f"{name}_id"
        )
        for name in ("product", "seller")
    }
    return union_all(
        df.select(lit(name).alias("dimension_name"), "*")
        for name, df in members.items()
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with its stored schema: four dimension keys, order ID, price and freight."""
    return facts.build_model(read_sources(spark, data_dir))["fact_sales"]


def _load_enriched_sales(
    spark: SparkSession, data_dir: str, customer_match: str
) -> DataFrame:
    sources = read_sources(spark, data_dir)
    return facts.build_enriched_sales(
        sources, dimensions.build_dimensions(sources), customer_match
    )


def fact_sales_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with dimension attributes, fanning out each line to one row per address of its buyer."""
    return _load_enriched_sales(spark, data_dir, "person").select(
        *_ENRICHED_SALES_COLUMNS
    )


def fact_sales_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with dimension attributes, matching each line to the ordering account's address."""
    return _load_enriched_sales(spark, data_dir, "address").select(
        *_ENRICHED_SALES_COLUMNS
    )


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines excluded from the sales fact, each with its rejection reason."""
    sources = read_sources(
        spark, data_dir, ["order_items", "orders", "customers", "products", "sellers"]
    )
    return rejects.find_rejected_lines(sources)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table at order grain, with basket size and totals."""
    return facts.build_fact_orders(
        **read_sources(spark, data_dir, ["orders", "order_items"])
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by 2018 revenue, matching sales to customers by person."""
    return top_categories_from_sources(
        read_sources(spark, data_dir), customer_match="person"
    )


def top_categories_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by 2018 revenue, attributing each sale to a single address."""
    return top_categories_from_sources(
        read_sources(spark, data_dir), customer_match="address"
    )


def sql_over_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query revenue by seller state and quarter with Spark SQL."""
    return reports.query_model(
        facts.build_model(read_sources(spark, data_dir), "person"),
        REVENUE_BY_SELLER_STATE,
    )


def sql_over_portuguese_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query monthly sales by customer state with Spark SQL, using the Portuguese table and column names."""
    model = rename_to_portuguese(
        facts.build_model(read_sources(spark, data_dir), "person")
    )
    return reports.query_model(model, MONTHLY_SALES_IN_PORTUGUESE)


def sales_wide_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the sales fact denormalized with its dimensions and coordinates, partitioned by year and month."""
    wide_df = build_wide_sales_from_sources(read_sources(spark, data_dir))
    root = root or new_temp_path(spark, "export")
    return write_table(wide_df, f"{root}/sales_wide", partition_by=["year", "month"])
