"""Reconcile the sales fact with the order lines: rejected lines and lines duplicated by join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.numbers import line_total
from starloom.operators.joins import flag_match, skew_join
from starloom.operators.key_filter import KeyFilter
from starloom.operators.rows import Tables, union_all
from starloom.plans.dimensions import known_zips
from starloom.plans.lines import join_accounts, filter_priced_lines, join_orders
from starloom.plans.weighted import member_weights, find_multi_address_customers
from starloom.storage.workspace import materialize


def order_faults(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order id's rejection reason as ``order_fault``, or an empty string if any of its rows is valid."""
    fault_sql = """CASE WHEN NOT bool_or(has_person) THEN 'no_customer'
                    WHEN NOT bool_or(has_person AND order_purchase_timestamp IS NOT NULL) THEN 'no_date'
                    ELSE '' END"""
    flagged = flag_match(
        orders,
        customers.where("customer_unique_id IS NOT NULL"),
        "customer_id",
        "has_person",
    )
    return flagged.groupBy("order_id").agg(expr(fault_sql).alias("order_fault"))


def explain_rejects(
    order_items: DataFrame, faults: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return each rejected order line once, with the first ``reason`` that applies.

    ``faults`` is the output of ``order_faults``. Products and sellers may be sources or dimensions.
    """
    lines = flag_match(order_items, sellers, "seller_id", "has_seller")
    lines = flag_match(lines, products, "product_id", "has_product")
    lines = skew_join(lines, faults, "order_id", "left")
    reason = (
        when(isnull("order_fault"), "no_order")
        .when(col("order_fault") != "", col("order_fault"))
        .when(~col("has_product"), "no_product")
        .when(~col("has_seller"), "no_seller")
        .when(isnull("price") | isnan("price"), "no_price")
        .when(isnull("freight_value") | isnan("freight_value"), "no_freight")
    )
    return lines.select(*order_items.columns, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def find_reject_candidates(
    order_items: DataFrame, faults: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return all lines that ``explain_rejects`` reports, plus a few false positives. Only distinct ids are shuffled."""
    lookups = {
        "order_id": faults.where("order_fault = ''"),
        "product_id": products,
        "seller_id": sellers,
    }
    # Distinct ids have no hot key, so a plain join can reuse their partitioning.
    invalid_ids = union_all(
        order_items.select(key)
        .distinct()
        .join(
            table.select(key).distinct().withColumn("is_sound", lit(True)), key, "left"
        )
        .where("is_sound IS NULL")
        .selectExpr(f"string({key}) AS id")
        for key, table in lookups.items()
    )
    invalid_id_filter = KeyFilter(materialize(invalid_ids, "unsound-ids"), ["id"])
    lines = order_items
    for key in lookups:
        lines = invalid_id_filter.flag(lines, [key], f"_doubtful_{key}")
    missing_amount_conditions = (
        f"{name} IS NULL OR isnan({name})" for name in ("price", "freight_value")
    )
    return lines.where(
        " OR ".join(
            [*(f"_doubtful_{key}" for key in lookups), *missing_amount_conditions]
        )
    ).select(order_items.columns)


def find_rejected_lines(sources: Tables) -> DataFrame:
    """Return the source order lines that produce no fact row, with their rejection ``reason``."""
    faults = order_faults(sources["orders"], sources["customers"])
    return explain_rejects(
        sources["order_items"], faults, sources["products"], sources["sellers"]
    )


def compute_revenue_fanout(
    order_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Compute the revenue overstated for each multi-address customer when sales are matched by person."""
    multi_address_accounts = skew_join(
        customers,
        find_multi_address_customers(customers, known_zips(geolocation)),
        "customer_unique_id",
    )
    # Multi-address customers are rare. If their orders can be broadcast, the lines need no shuffle.
    columns = [
        "order_id",
        "order_purchase_timestamp",
        "customer_unique_id",
        "address_count",
    ]
    multi_address_orders = materialize(
        join_accounts(orders, multi_address_accounts).select(columns), "mover-orders"
    )
    return (
        join_orders(filter_priced_lines(order_items), multi_address_orders)
        .groupBy("customer_unique_id", "address_count")
        .agg(count("*").alias("line_count"), F.sum(line_total()).alias("revenue"))
        .withColumn("overstated_revenue", expr("revenue * (address_count - 1)"))
    )


def build_revenue_bridge(sources: Tables, customer_match: str = "address") -> DataFrame:
    """Compute control totals for the priced lines after each fact join, without building the fact table.

    Returns one row per ``step``: ``priced``, ``resolved`` (excludes lines without an order, product or seller),
    then the cumulative fan-out from duplicates in ``orders``, ``addresses``, ``categories`` and ``sellers``.
    The last step matches the ``line_count`` and ``revenue`` of the fact rows with finite amounts.
    """
    weights = member_weights(sources, customer_match)
    order_aggs = count("*").alias("order_rows"), F.sum("address_count").alias(
        "addresses"
    )
    category_count = count("*").alias("categories")
    lines = skew_join(
        filter_priced_lines(sources["order_items"]),
        weights["seller_weights"],
        "seller_id",
        "left",
    )
    lines = skew_join(
        lines,
        weights["categories"].groupBy("product_id").agg(category_count),
        "product_id",
        "left",
    )
    lines = skew_join(
        lines,
        weights["order_weights"].groupBy("order_id").agg(*order_aggs),
        "order_id",
        "left",
    )
    is_resolved = isnotnull(expr("order_rows * categories * listing_count")).cast(
        "bigint"
    )
    multipliers = {
        "priced": lit(1),
        "resolved": is_resolved,
        "orders": is_resolved * col("order_rows"),
        "addresses": is_resolved * col("addresses"),
        "categories": is_resolved * expr("addresses * categories"),
        "sellers": expr("addresses * categories * listing_count"),
    }
    totals = (
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            F.sum(multiplier).alias("line_count"),
            F.sum(multiplier * line_total()).alias("revenue"),
        )
        for step_no, (step, multiplier) in enumerate(multipliers.items(), 1)
    )
    return lines.agg(array(*totals).alias("steps")).select(inline("steps")).fillna(0)
