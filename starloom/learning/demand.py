"""Forecast daily unit sales per category.

Daily sales are too sparse to model each category separately, so the forecast is top-down:
the recent marketplace level, times weekday seasonality, times the category's recent share.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    isnotnull,
    lit,
    pmod,
    try_divide,
)

from starloom.plans.lines import join_product_category, join_orders
from starloom.storage.workspace import checkpointed

# Decay half-lives in days. The level changes quickly, category shares slowly and weekly seasonality very little.
_LEVEL_HALF_LIFE = 14
_SHARE_HALF_LIFE = 60
_WEEKDAY_HALF_LIFE = 365


def forecast_demand(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    start: date = date(2019, 1, 1),
    horizon_days: int = 28,
) -> DataFrame:
    """Return daily ``forecast_lines`` and ``actual_lines`` for each category with sales before ``start``.

    The forecast uses only order lines purchased before ``start``.
    """
    category_col = "product_category_name"
    lines = join_orders(join_product_category(order_items, products), orders).where(
        isnotnull(category_col)
    )
    daily_counts = checkpointed(
        lines.groupBy(
            category_col, datediff("purchase_date", lit(start)).alias("day")
        ).count()
    )
    history = daily_counts.where("day < 0")
    recent_sales = history.groupBy(category_col).agg(
        F.sum(col("count") * _decay_weight(_SHARE_HALF_LIFE)).alias("recent")
    )
    share = try_divide("recent", recent_sales.select(F.sum("recent")).scalar())
    return (
        recent_sales.select(
            category_col,
            share.alias("share"),
            expr(f"explode(sequence(0, {horizon_days - 1})) AS day"),
        )
        .withColumn("weekday", expr("day % 7"))
        .join(_forecast_weekday_totals(history), "weekday", "left")
        .join(daily_counts, [category_col, "day"], "left")
        .select(
            category_col,
            date_add(lit(start), "day").alias("forecast_date"),
            expr("coalesce(count, 0) AS actual_lines"),
            expr("coalesce(share * expected, 0) AS forecast_lines"),
        )
    )


def _decay_weight(half_life: int) -> Column:
    """Return the exponential decay weight for ``day`` (negative before the start), with ``half_life`` in days."""
    return F.pow(2.0, col("day") / half_life)


def _daily_totals(history: DataFrame) -> DataFrame:
    """Return total ``lines`` across categories for each ``day`` before the start, filling gaps with zero."""
    day_spine = history.selectExpr("sequence(min(day), -1) AS days").selectExpr(
        "explode(days) AS day", "0L AS count"
    )
    return (
        history.select("day", "count")
        .union(day_spine)
        .groupBy("day")
        .agg(F.sum("count").alias("lines"))
    )


def _forecast_weekday_totals(history: DataFrame) -> DataFrame:
    """Forecast the ``expected`` line count across categories for each ``weekday``, numbered from the start date.

    Each weekday's long-term baseline is scaled by the ratio of recent sales to their baseline.
    """
    lines = col("lines")
    weekday_weight = _decay_weight(_WEEKDAY_HALF_LIFE)
    level_weight = _decay_weight(_LEVEL_HALF_LIFE)
    weekday_stats = checkpointed(
        _daily_totals(history)
        .groupBy(pmod("day", 7).alias("weekday"))
        .agg(
            try_divide(F.sum(lines * weekday_weight), F.sum(weekday_weight)).alias(
                "usual"
            ),
            F.sum(lines * level_weight).alias("recent_lines"),
            F.sum(level_weight).alias("recent_days"),
        )
    )
    level = weekday_stats.selectExpr(
        "try_divide(sum(recent_lines), sum(usual * recent_days))"
    ).scalar()
    return weekday_stats.select("weekday", (col("usual") * level).alias("expected"))
