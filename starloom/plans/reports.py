"""Reporting queries over the star schema, using the DataFrame API or SQL."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull

from starloom.functions.numbers import line_total
from starloom.functions.text import NO_LABEL, quoted
from starloom.operators.broadcasts import fits_broadcast
from starloom.operators.joins import skew_join
from starloom.operators.rows import Tables, get_tables_session, top_k, top_k_per_group
from starloom.plans.dimensions import DIMENSION_KEYS
from starloom.plans.facts import prefix_location_columns

# Join in order of increasing cardinality, because repeated attributes compress well in later shuffles.
# The date dimension is too small to need a shuffle.
_JOIN_ORDER = ("dim_seller", "dim_product", "dim_customer", "dim_date")
_BROADCAST_DIMENSIONS = ("dim_seller", "dim_product")


def star_join(model: Tables, dimensions: Sequence[str]) -> DataFrame:
    """Join the sales fact to the given dimensions on their surrogate keys.

    If sellers or products are small enough, they are broadcast and joined last to avoid shuffling their attributes.
    """
    sales = model["fact_sales"]
    dim_tables = {
        name: prefix_location_columns(model[name], name.removeprefix("dim_"))
        for name in dimensions
    }
    attributes = (
        column
        for name, df in dim_tables.items()
        for column in df.columns
        if column != DIMENSION_KEYS[name]
    )
    columns = [*sales.columns, *attributes]
    broadcast_dims = {
        name
        for name in dim_tables
        if name in _BROADCAST_DIMENSIONS
        and fits_broadcast(dim_tables[name], DIMENSION_KEYS[name])
    }
    for name in sorted(
        dim_tables, key=lambda name: (name in broadcast_dims, _JOIN_ORDER.index(name))
    ):
        sales = skew_join(
            sales,
            broadcast(dim_tables[name]) if name in broadcast_dims else dim_tables[name],
            DIMENSION_KEYS[name],
        )
    return sales.select(*map(quoted, columns))


def filter_report(
    sales: DataFrame, year: int | None, exclude: Sequence[str] = (NO_LABEL,)
) -> DataFrame:
    """Drop rows whose category is null or in ``exclude``, and filter to ``year`` if given."""
    categorized = sales.where(
        isnotnull("category") & ~col("category").isin(list(exclude))
    )
    return categorized if year is None else categorized.where(col("year") == year)


def aggregate_revenue(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` (price plus freight) by ``keys``."""
    return sales.groupBy(*keys).agg(
        count("*").alias("line_count"), F.sum(line_total()).alias("revenue")
    )


def get_top_categories_for_year(revenue: DataFrame, year: int, k: int) -> DataFrame:
    """Return a year's top ``k`` categories from yearly category revenue, compared in cents with ties broken by name."""
    top_df = top_k(filter_report(revenue, year), F.round("revenue", 2), k, ["category"])
    return top_df.select("year", "category", "revenue")


def rank_categories_per_year(revenue: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` categories by revenue for each year, with their ``category_rank``."""
    categorized = filter_report(revenue, year=None)
    ranked = top_k_per_group(
        categorized, ["year"], F.round("revenue", 2), k, ["category"], "category_rank"
    )
    return ranked.select("year", "category_rank", "category", "revenue")


def compute_category_revenue(model: Tables) -> DataFrame:
    """Compute line count and revenue per purchase year and category, including ``N/A`` and canceled orders."""
    # The product dimension may be too large to broadcast, so pre-aggregate the fact before joining it.
    product_revenue = aggregate_revenue(
        star_join(model, ["dim_date"]), ["year", "product_key"]
    )
    totals = (F.sum(name).alias(name) for name in ("line_count", "revenue"))
    return (
        skew_join(product_revenue, model["dim_product"], "product_key")
        .groupBy("year", "category")
        .agg(*totals)
    )


def top_categories(model: Tables, year: int = 2018, k: int = 10) -> DataFrame:
    """Return the top ``k`` product categories by revenue for ``year``."""
    return get_top_categories_for_year(compute_category_revenue(model), year, k)


def query_model(
    model: Tables, sql: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query on the model's tables, which remain registered as temp views with lowercase names."""
    for name, table in model.items():
        table.createOrReplaceTempView(name.lower())
    return get_tables_session(model).sql(sql, args=dict(args or {}))
