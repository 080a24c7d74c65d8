"""The sales fact table, and a second fact table at order grain.

Null join keys never match, duplicate source rows fan out, and orders of every status are included.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct

from starloom.functions.dates import event_date
from starloom.operators.broadcasts import broadcast_if_fits
from starloom.operators.dimensions import DimensionSpec, attach_key
from starloom.operators.fan_out import fan_out_join
from starloom.operators.joins import skew_join
from starloom.operators.rows import Tables, get_tables_session, split_incomplete
from starloom.plans.dimensions import CUSTOMER, build_dimensions, add_geo_key
from starloom.plans.lines import filter_priced_lines
from starloom.storage.sinks import run_concurrently

CUSTOMER_MATCHES = ("address", "person")
FACT_KEYS = ("product_key", "customer_key", "seller_key", "date_key")
FACT_COLUMNS = (*FACT_KEYS, "order_id", "price", "freight_value")


def order_lines(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each line to its order and ``customer_unique_id``, dropping lines with no matching order or customer."""
    customer_ids = customers.select("customer_id", "customer_unique_id")
    return skew_join(
        order_items, skew_join(orders, customer_ids, "customer_id"), "order_id"
    )


def prefix_location_columns(dimension: DataFrame, role: str) -> DataFrame:
    """Prefix a dimension's location columns with its role, so that customer and seller columns don't collide."""
    return dimension.withColumnsRenamed(
        {"zip_prefix": f"{role}_zip", "geo_key": f"{role}_geo_key"}
    )


def resolve_date_key(
    df: DataFrame, timestamp_column: str, dim_date: DataFrame
) -> DataFrame:
    """Left join the date dimension on the date of ``timestamp_column``; unmatched rows get nulls."""
    # Safe to broadcast regardless of sales volume: at most 366 narrow rows per year.
    return df.withColumn("purchase_date", event_date(timestamp_column)).join(
        broadcast(dim_date), "purchase_date", "left"
    )


def matches_by_person(customer_match: str) -> bool:
    """Return whether sales are attributed to all of a person's addresses rather than only the ordering address."""
    if customer_match not in CUSTOMER_MATCHES:
        raise ValueError(
            f"customer_match must be one of {CUSTOMER_MATCHES}, not {customer_match!r}"
        )
    return customer_match == "person"


def resolve_orders(
    sources: Tables, dimensions: Tables, customer_match: str
) -> DataFrame:
    """Join orders to the customer and date dimensions, dropping orders with no person or date.

    The lookups run at account and order grain, before the join to the much larger order lines table.
    """
    orders = sources["orders"]
    accounts = sources["customers"].where("customer_unique_id IS NOT NULL")
    if matches_by_person(customer_match):
        with_unique_id = skew_join(
            orders, accounts.select("customer_id", "customer_unique_id"), "customer_id"
        )
        with_customer = fan_out_join(
            with_unique_id, dimensions["dim_customer"], "customer_unique_id"
        )
    else:
        accounts_with_geo = add_geo_key(
            accounts, "customer_zip_code_prefix", dimensions["dim_geolocation"]
        )
        with_customer = skew_join(
            orders,
            attach_key(accounts_with_geo, dimensions["dim_customer"], CUSTOMER),
            "customer_id",
        )
    with_date = resolve_date_key(
        prefix_location_columns(with_customer, "customer"),
        "order_purchase_timestamp",
        dimensions["dim_date"],
    )
    return with_date.where("date_key IS NOT NULL")


def resolve_goods(order_items: DataFrame, dimensions: Tables) -> DataFrame:
    """Left join order lines to the product and seller dimensions; unmatched lines get nulls.

    A product has at most one member per category, but the number of addresses per seller is unbounded.
    """
    products = broadcast_if_fits(dimensions["dim_product"], "product_id")
    with_products = skew_join(order_items, products, "product_id", "left")
    sellers = prefix_location_columns(dimensions["dim_seller"], "seller")
    return fan_out_join(with_products, sellers, "seller_id", "left", small_right=True)


def resolve_lines(
    order_items: DataFrame, resolved_orders: DataFrame, dimensions: Tables
) -> DataFrame:
    """Add the columns of all four dimensions to each order line, with nulls where there is no match."""
    return skew_join(
        resolve_goods(order_items, dimensions), resolved_orders, "order_id", "left"
    )


def build_enriched_sales(
    sources: Tables, dimensions: Tables, customer_match: str = "address"
) -> DataFrame:
    """Build the sales fact rows with all dimension attributes alongside the surrogate keys."""
    # Run concurrently: either step may first count a dimension's hot keys, a job too small to saturate a cluster.
    lines, orders = run_concurrently(
        get_tables_session(sources),
        partial(resolve_goods, sources["order_items"], dimensions),
        partial(resolve_orders, sources, dimensions, customer_match),
    )
    complete, _ = split_incomplete(
        skew_join(lines, orders, "order_id", "left"), FACT_COLUMNS
    )
    return complete


def fact_sales(
    sources: Tables,
    dimensions: Tables,
    customer_match: str = "address",
    custom_specs: Sequence[DimensionSpec] = (),
) -> DataFrame:
    """Build the sales fact table: four surrogate keys, order id, price and freight. Duplicate lines are kept.

    With ``address`` matching, a line is attributed to the ordering account's address. With ``person``
    matching, it fans out to every address of that person and counts once per address. Each dimension in
    ``custom_specs`` that is sourced from orders or order lines adds its key as an extra column.
    """
    keyed_sources = dict(sources)
    linked_specs = get_fact_linked_specs(custom_specs)
    for spec in linked_specs:
        keyed_sources[spec.source] = attach_key(
            keyed_sources[spec.source], dimensions[spec.name], spec
        )
    return build_enriched_sales(keyed_sources, dimensions, customer_match).select(
        *FACT_COLUMNS, *(spec.key for spec in linked_specs)
    )


def get_fact_linked_specs(specs: Sequence[DimensionSpec]) -> list[DimensionSpec]:
    """Return the dimension specs whose keys are added to the sales fact table."""
    return [spec for spec in specs if spec.source in ("orders", "order_items")]


def build_model(
    sources: Tables, customer_match: str = "address"
) -> dict[str, DataFrame]:
    """Build the six model tables, keyed by name, for queries that don't need them stored."""
    dimensions = build_dimensions(sources)
    return {**dimensions, "fact_sales": fact_sales(sources, dimensions, customer_match)}


def build_fact_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Build one row per order id with its earliest purchase date, basket size and totals (zero if it has no lines)."""
    grouped_orders = orders.where("order_id IS NOT NULL").groupBy("order_id")
    order_totals = (
        filter_priced_lines(order_items)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("product_id").alias("product_count"),
            count_distinct("seller_id").alias("seller_count"),
            F.sum("price").alias("price_total"),
            F.sum("freight_value").alias("freight_total"),
        )
    )
    first_purchase_date = event_date(F.min("order_purchase_timestamp")).alias(
        "purchase_date"
    )
    # Both sides have one row per order, so a plain join can reuse their partitioning.
    return (
        grouped_orders.agg(first_purchase_date)
        .join(order_totals, "order_id", "left")
        .fillna(0)
    )
