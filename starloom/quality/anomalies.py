"""Detect anomalies that a single rule cannot express: price outliers and unusual daily order volumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, expr

from starloom.functions.numbers import cents, is_finite
from starloom.operators.distributions import (
    discrete_quantile,
    rank_values,
    value_counts,
)
from starloom.operators.joins import skew_join
from starloom.plans.lines import dated_orders, join_product_category
from starloom.storage.workspace import materialize


def price_outliers(
    order_items: DataFrame, products: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return lines priced more than ``iqr_multiplier`` interquartile ranges beyond their category's exact quartiles.

    Prices are compared in whole cents, and ``side`` is ``low`` or ``high``.
    """
    group_keys = ["product_category_name"]
    lines = join_product_category(order_items.where(is_finite("price")), products)
    # Converting to cents preserves sort order, so it can be deferred until the quartiles are computed.
    quartiles = (
        rank_values(value_counts(lines, group_keys, "price"), group_keys)
        .groupBy(*group_keys)
        .agg(discrete_quantile(0.25).alias("q1"), discrete_quantile(0.75).alias("q3"))
        .withColumns({"q1": cents("q1"), "q3": cents("q3")})
        .selectExpr(
            "*",
            f"q1 - {iqr_multiplier} * (q3 - q1) AS lowest",
            f"q3 + {iqr_multiplier} * (q3 - q1) AS highest",
        )
    )
    bounds = materialize(quartiles, "price-fences")
    return (
        skew_join(
            lines.withColumn("price", cents("price")),
            bounds,
            group_keys,
            nulls_match=True,
        )
        .where("price < lowest OR price > highest")
        .selectExpr(
            *("order_id", "order_item_id", "product_id", *group_keys),
            *(f"double({name}) / 100 AS {name}" for name in ("price", "q1", "q3")),
            "if(price < lowest, 'low', 'high') AS side",
        )
    )


def detect_daily_volume_anomalies(
    orders: DataFrame, window_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Compare each day's order row count with the preceding ``window_days`` days, including days with no orders.

    ``anomaly`` is ``high`` or ``low`` beyond ``z_threshold`` standard deviations, otherwise ``none``. The test
    uses integer arithmetic, so floating-point error never flags a day exactly on the threshold.
    """
    daily_counts = (
        dated_orders(orders).groupBy("purchase_date").agg(count("*").alias("rows"))
    )
    date_range = daily_counts.selectExpr(
        "sequence(min(purchase_date), max(purchase_date)) AS days"
    )
    zero_counts = date_range.selectExpr("explode(days)", "0L")
    filled_counts = (
        daily_counts.union(zero_counts)
        .groupBy("purchase_date")
        .agg(F.sum("rows").alias("n"))
    )
    # Explode each day into the dates whose baseline includes it, to avoid an unpartitioned window.
    rolling_stats = (
        filled_counts.selectExpr(
            "purchase_date",
            "CAST(n AS DECIMAL(15)) AS n",
            f"explode(sequence(0, {window_days})) AS ahead",
        )
        .groupBy(date_add("purchase_date", "ahead").alias("purchase_date"))
        .agg(
            expr("bigint(max(n) FILTER (WHERE ahead = 0)) AS order_rows"),
            expr(
                f"if(count(*) > {window_days}, sum(n) FILTER (WHERE ahead > 0), NULL) AS total"
            ),
            expr("sum(n * n) FILTER (WHERE ahead > 0) AS squares"),
        )
        .where("order_rows IS NOT NULL")
        .selectExpr(
            "*",
            f"{window_days} * order_rows - total AS gap",
            f"{window_days} * squares - total * total AS scatter",
        )
    )
    exceeds_threshold = (
        f"gap * gap * {window_days - 1} > scatter * {z_threshold**2 * window_days}"
    )
    return rolling_stats.selectExpr(
        "purchase_date",
        "order_rows",
        f"double(total) / {window_days} AS baseline_mean",
        f"sqrt(double(scatter) / {window_days * (window_days - 1)}) AS baseline_stddev",
        f"if({exceeds_threshold}, if(gap > 0, 'high', 'low'), 'none') AS anomaly",
    )
