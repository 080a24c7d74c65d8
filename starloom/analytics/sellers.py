"""Seller performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starloom.operators.distributions import continuous_quantile, rank_values
from starloom.plans.lines import filter_priced_lines, join_orders

_DISTINCT_COUNTS = {
    "order_count": "order_id",
    "product_count": "product_id",
    "account_count": "customer_id",
}


def scorecard(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute volume, distinct counts, revenue, exact median price and cancellation rate per seller with sales."""
    lines = join_orders(
        filter_priced_lines(order_items).where("seller_id IS NOT NULL"), orders
    )
    ranked = rank_values(_aggregate_seller_metrics(lines), ["seller_id"])
    return ranked.groupBy("seller_id").agg(
        F.max("total").alias("line_count"),
        *(F.sum(name).alias(name) for name in _DISTINCT_COUNTS),
        expr("sum(value * weight + freight) AS revenue"),
        continuous_quantile(0.5).alias("median_price"),
        expr(
            "sum(canceled) FILTER (WHERE value IS NOT NULL) / max(total) AS canceled_share"
        ),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )


def _aggregate_seller_metrics(lines: DataFrame) -> DataFrame:
    """Aggregate totals by seller and price (``value``), plus one null-price row per seller for the distinct counts.

    Grouping sets compute all aggregates in a single pass, so the join to orders runs only once.
    """
    grouping_cols = ["price", *_DISTINCT_COUNTS.values()]
    return (
        lines.groupingSets(
            [["seller_id", name] for name in grouping_cols], "seller_id", *grouping_cols
        )
        .agg(
            count("*").alias("weight"),
            F.sum("freight_value").alias("freight"),
            expr("count_if(order_status = 'canceled') AS canceled"),
            F.min("purchase_date").alias("first_sale"),
            F.max("purchase_date").alias("last_sale"),
        )
        .groupBy("seller_id", col("price").alias("value"))
        .agg(
            *(count(column).alias(name) for name, column in _DISTINCT_COUNTS.items()),
            *(F.sum(name).alias(name) for name in ("weight", "freight", "canceled")),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
        )
    )
