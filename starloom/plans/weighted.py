"""Compute category revenue directly from the sources, without building the fact table.

An order line fans out to one fact row per matching customer member and seller member. Weighting the
line by those member counts gives the same totals without generating the rows, so a customer with
thousands of addresses needs a single weight instead of thousands of copies of every line.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from starloom.functions.numbers import line_total
from starloom.operators.joins import skew_join
from starloom.operators.rows import Tables, split_incomplete
from starloom.plans.dimensions import (
    build_customer_members,
    known_zips,
    build_product_members,
    build_seller_members,
)
from starloom.plans.facts import matches_by_person
from starloom.plans.lines import dated_orders, filter_orders_by_year
from starloom.plans.reports import get_top_categories_for_year


def find_multi_address_customers(customers: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Return customers with multiple members in the customer dimension, with the count as ``address_count``."""
    by_customer = build_customer_members(customers, dim_geo).groupBy(
        "customer_unique_id"
    )
    return by_customer.agg(count("*").alias("address_count")).where("address_count > 1")


def member_weights(sources: Tables, customer_match: str) -> dict[str, DataFrame]:
    """Build the lookup tables that weight order lines: ``order_weights``, ``seller_weights`` and ``categories``."""
    dim_geo = known_zips(sources["geolocation"])
    accounts = sources["customers"].where("customer_unique_id IS NOT NULL")
    if matches_by_person(customer_match):
        accounts_with_counts = skew_join(
            accounts,
            find_multi_address_customers(accounts, dim_geo),
            "customer_unique_id",
            "left",
        )
        accounts = accounts_with_counts.fillna(1, ["address_count"])
    else:
        accounts = accounts.withColumn("address_count", lit(1))
    orders = skew_join(dated_orders(sources["orders"]), accounts, "customer_id")
    sellers = build_seller_members(sources["sellers"], dim_geo)
    return {
        "order_weights": orders.selectExpr(
            "order_id", "year(purchase_date) AS year", "address_count"
        ),
        "seller_weights": sellers.groupBy("seller_id").agg(
            count("*").alias("listing_count")
        ),
        "categories": build_product_members(
            sources["products"], sources["translation"]
        ),
    }


def compute_weighted_category_revenue(
    order_items: DataFrame, weights: Tables
) -> DataFrame:
    """Compute ``revenue`` per ``year`` and ``category``, matching a fact table built from these lines.

    The lines are shuffled once to join their orders. Sellers and products are joined after aggregation.
    """
    lines, _ = split_incomplete(order_items, ["price", "freight_value"])
    amounts = lines.select(
        "order_id", "product_id", "seller_id", line_total().alias("amount")
    )
    product_seller_totals = (
        skew_join(amounts, weights["order_weights"], "order_id")
        .groupBy("year", "product_id", "seller_id")
        .agg(expr("sum(amount * address_count) AS amount"))
    )
    with_seller_weights = skew_join(
        product_seller_totals, weights["seller_weights"], "seller_id"
    )
    with_categories = skew_join(
        with_seller_weights, weights["categories"], "product_id"
    )
    return with_categories.groupBy("year", "category").agg(
        expr("sum(amount * listing_count) AS revenue")
    )


def top_categories_from_sources(
    sources: Tables, year: int = 2018, k: int = 10, customer_match: str = "address"
) -> DataFrame:
    """Compute the equivalent of ``reports.top_categories`` directly from the sources."""
    weights = member_weights(
        {**sources, "orders": filter_orders_by_year(sources["orders"], year)},
        customer_match,
    )
    return get_top_categories_for_year(
        compute_weighted_category_revenue(sources["order_items"], weights), year, k
    )
