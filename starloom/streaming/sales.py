"""Streaming jobs that incrementally update the sales fact table and its reports.

Joins with static tables run inside each micro-batch, where adaptive query execution can handle skewed keys.
Totals are stored in tables rather than in watermarked state, so late data is never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.functions.numbers import line_total
from starloom.operators.joins import skew_join
from starloom.operators.rows import Tables, split_incomplete
from starloom.plans.facts import FACT_COLUMNS, resolve_lines, resolve_orders
from starloom.plans.lines import dated_orders, filter_priced_lines
from starloom.plans.refresh import store_dimensions
from starloom.plans.rejects import find_reject_candidates, explain_rejects, order_faults
from starloom.plans.reports import rank_categories_per_year, star_join
from starloom.plans.weighted import member_weights, compute_weighted_category_revenue
from starloom.storage.lookups import BUCKET_COLUMN
from starloom.storage.sinks import run_concurrently
from starloom.storage.standing import prune_static_tables, standing_tables
from starloom.storage.tables import AppendTable, KeyedTable
from starloom.storage.workspace import new_temp_path
from starloom.streaming.runtime import StreamJob, create_foreach_batch_job

_FACT_SCHEMA = (
    "product_key bigint, customer_key bigint, seller_key bigint, date_key bigint,"
    " order_id string, price double, freight_value double"
)
# Join key between order lines and each static table.
_FACT_LOOKUP_KEYS = {
    "order_keys": "order_id",
    "order_faults": "order_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
}
_WEIGHT_LOOKUP_KEYS = {
    "order_weights": "order_id",
    "categories": "product_id",
    "seller_weights": "seller_id",
}


def load_fact(
    order_items: DataFrame, sources: Tables, root: str, customer_match: str = "address"
) -> StreamJob:
    """Append incoming order lines to the sales fact table and quarantine those that produce no fact row.

    The job's ``read`` returns the fact table joined to its four dimensions; see also ``get_fact_quarantine``.
    """
    spark = order_items.sparkSession

    def build_static_tables() -> Tables:
        dimensions = store_dimensions(sources, new_temp_path(spark, "dimensions"))
        orders = resolve_orders(sources, dimensions, customer_match).select(
            "order_id", "customer_key", "date_key"
        )
        order_errors = order_faults(sources["orders"], sources["customers"])
        return dimensions | {"order_keys": orders, "order_faults": order_errors}

    static_tables = standing_tables(spark, root, build_static_tables, _FACT_LOOKUP_KEYS)
    fact = AppendTable(spark, f"{root}/fact_sales", _FACT_SCHEMA)
    quarantine = get_fact_quarantine(order_items, root)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        lookups = prune_static_tables(static_tables, _FACT_LOOKUP_KEYS, lines)
        valid, _ = split_incomplete(
            resolve_lines(lines, lookups["order_keys"], lookups), FACT_COLUMNS
        )
        parent_tables = (
            lookups["order_faults"],
            lookups["dim_product"],
            lookups["dim_seller"],
        )
        rejected = explain_rejects(
            find_reject_candidates(lines, *parent_tables), *parent_tables
        )
        run_concurrently(
            spark,
            partial(fact.append, valid, batch_id),
            partial(quarantine.append, rejected, batch_id),
        )

    def read_denormalized() -> DataFrame:
        star_schema = {
            name: df.drop(BUCKET_COLUMN) for name, df in static_tables.items()
        } | {"fact_sales": fact.read()}
        return star_join(
            star_schema, ["dim_product", "dim_customer", "dim_seller", "dim_date"]
        )

    return create_foreach_batch_job(order_items, root, process_batch, read_denormalized)


def get_fact_quarantine(order_items: DataFrame, root: str) -> AppendTable:
    """Return the quarantine table, which holds each line rejected by ``load_fact`` once, with a ``reason``."""
    return AppendTable(
        order_items.sparkSession,
        f"{root}/quarantine",
        f"{order_items.schema.toDDL()}, reason string",
    )


def top_categories(
    order_items: DataFrame,
    sources: Tables,
    root: str,
    k: int = 10,
    customer_match: str = "address",
) -> StreamJob:
    """Incrementally aggregate revenue by year and category, and recompute each year's top ``k`` categories."""
    spark = order_items.sparkSession
    weights = standing_tables(
        spark,
        root,
        partial(member_weights, sources, customer_match),
        _WEIGHT_LOOKUP_KEYS,
    )
    totals = KeyedTable(
        spark,
        f"{root}/totals",
        "year int, category string, revenue double",
        ["year", "category"],
    )
    report_schema = "year int, category_rank int, category string, revenue double"
    report = KeyedTable(
        spark, f"{root}/report", report_schema, ["year", "category_rank"]
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        totals.accumulate(
            compute_weighted_category_revenue(
                lines, prune_static_tables(weights, _WEIGHT_LOOKUP_KEYS, lines)
            ),
            batch_id,
        )
        report.load(rank_categories_per_year(totals.read(), k), batch_id)

    return create_foreach_batch_job(order_items, root, process_batch, report.read)


def daily_revenue(orders: DataFrame, order_items: DataFrame, root: str) -> StreamJob:
    """Incrementally aggregate the line count, revenue and freight of incoming orders by purchase date."""
    spark = orders.sparkSession
    measures = {
        "line_count": lit(1),
        "revenue": line_total(),
        "freight_total": col("freight_value"),
    }
    sum_exprs = (F.sum(measure).alias(name) for name, measure in measures.items())
    order_totals = filter_priced_lines(order_items).groupBy("order_id").agg(*sum_exprs)
    keys = {"order_totals": "order_id"}
    static_tables = standing_tables(
        spark, root, lambda: {"order_totals": order_totals}, keys
    )
    schema = (
        "purchase_date date, line_count bigint, revenue double, freight_total double"
    )
    daily_totals = KeyedTable(spark, f"{root}/table", schema, ["purchase_date"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookups = prune_static_tables(static_tables, keys, batch_df)
        daily_totals.accumulate(
            skew_join(dated_orders(batch_df), lookups["order_totals"], "order_id"),
            batch_id,
        )

    return create_foreach_batch_job(orders, root, process_batch, daily_totals.read)
