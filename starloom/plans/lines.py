"""Shared views of the source tables, for reports that don't need surrogate keys.

All joins are inner: null join keys never match, duplicate rows fan out, and every order status is included.
"""

from pyspark.sql import DataFrame

from starloom.functions.dates import event_date, in_years
from starloom.functions.numbers import is_finite
from starloom.operators.joins import skew_join


def filter_priced_lines(order_items: DataFrame) -> DataFrame:
    """Return the lines whose price and freight are both finite numbers."""
    return order_items.where(is_finite("price") & is_finite("freight_value"))


def dated_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null purchase timestamp, adding its date as ``purchase_date``."""
    with_timestamp = orders.where("order_purchase_timestamp IS NOT NULL")
    return with_timestamp.withColumn(
        "purchase_date", event_date("order_purchase_timestamp")
    )


def filter_orders_by_year(orders: DataFrame, *years: int) -> DataFrame:
    """Return the orders purchased in the given years."""
    return orders.where(in_years("order_purchase_timestamp", *years))


def join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join lines on ``order_id`` to the orders that have a purchase timestamp."""
    return skew_join(lines, dated_orders(orders), "order_id")


def join_product_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Each row with each ``product_category_name`` that its product is listed under, null included."""
    return skew_join(
        df,
        products.select("product_id", "product_category_name").distinct(),
        "product_id",
    )


def join_accounts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each order to every account row with the same ``customer_id``."""
    return skew_join(orders, customers, "customer_id")


def get_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join dated orders to their accounts, dropping rows with a null ``order_id`` or ``customer_unique_id``."""
    with_accounts = join_accounts(dated_orders(orders), customers)
    return with_accounts.where(
        "order_id IS NOT NULL AND customer_unique_id IS NOT NULL"
    )
