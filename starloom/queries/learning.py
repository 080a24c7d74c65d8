"""Machine learning queries: predictions, forecasts and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.learning.categories import predict_categories
from starloom.learning.demand import forecast_demand
from starloom.learning.freight import predict_freight
from starloom.learning.recommendations import owned_products, recommend
from starloom.learning.repeat_purchase import predict_repeat_purchase
from starloom.learning.segments import segment_buyers
from starloom.sources.parquet import read_sources

_SALES_SOURCES = ["order_items", "orders"]


def freight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict freight for order lines where it is missing, and for lines from 2019 onward for validation."""
    return predict_freight(
        **read_sources(
            spark, data_dir, [*_SALES_SOURCES, "customers", "sellers", "geolocation"]
        )
    )


def missing_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products, and for a holdout set of one eighth of the rest."""
    is_holdout = expr("right(product_id, 1) IN ('0', '1')")
    return predict_categories(
        **read_sources(spark, data_dir, ["products", "order_items"]),
        held_out=is_holdout
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(
        **read_sources(spark, data_dir, [*_SALES_SOURCES, "customers"])
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per category for the first four weeks of 2019."""
    return forecast_demand(
        **read_sources(spark, data_dir, [*_SALES_SOURCES, "products"])
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase within 180 days, as of October 2018."""
    return predict_repeat_purchase(
        **read_sources(spark, data_dir, ["orders", "customers"])
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each buyer, excluding those already purchased."""
    return recommend(
        owned_products(**read_sources(spark, data_dir, [*_SALES_SOURCES, "customers"]))
    )
