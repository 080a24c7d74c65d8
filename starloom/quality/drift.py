"""Data drift metrics across runs, months and years."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, year
from pyspark.sql.types import NumericType

from starloom.functions.dates import month_start
from starloom.functions.numbers import is_finite
from starloom.operators.distributions import ks_distance
from starloom.operators.joins import skew_join
from starloom.plans.lines import (
    filter_orders_by_year,
    join_product_category,
    join_orders,
)
from starloom.quality.profile_store import read_profile, save_profile, list_saved_runs
from starloom.quality.profiles import PROFILE_KEY, profile_numeric_by_group
from starloom.storage.workspace import checkpointed

_AMOUNT_COLUMNS = ("price", "freight_value")


def compare_profiles(
    old: DataFrame,
    new: DataFrame,
    key_cols: Sequence[str] = PROFILE_KEY,
    threshold: float = 0.1,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compare the numeric statistics of two profiles, one row per key and ``metric``, and flag drift.

    A metric has ``drifted`` if its relative change exceeds its entry in ``thresholds``, which defaults to
    ``threshold``. If the relative change is undefined, any difference counts as drift. A column that
    appears in only one profile is also flagged.
    """
    joined = _unpivot_metrics(old, key_cols, "old").join(
        _unpivot_metrics(new, key_cols, "new"), [*key_cols, "metric"], "full"
    )
    threshold_expr = lit(threshold)
    for metric, metric_threshold in (thresholds or {}).items():
        threshold_expr = when(col("metric") == metric, metric_threshold).otherwise(
            threshold_expr
        )
    has_drifted = coalesce(
        F.abs("relative_change") > threshold_expr, expr("NOT (old_value <=> new_value)")
    )
    return (
        joined.withColumn(
            "relative_change", expr("try_divide(new_value - old_value, abs(old_value))")
        )
        .withColumn("drifted", has_drifted | expr("in_old IS NULL OR in_new IS NULL"))
        .drop("in_old", "in_new")
    )


def _unpivot_metrics(
    profile: DataFrame, key_cols: Sequence[str], side: str
) -> DataFrame:
    metric_cols = [
        f.name
        for f in profile.schema
        if isinstance(f.dataType, NumericType) and f.name not in key_cols
    ]
    metrics_df = profile.select(
        *key_cols, *(col(name).cast("double") for name in metric_cols)
    )
    return metrics_df.unpivot(
        list(key_cols), metric_cols, "metric", f"{side}_value"
    ).withColumn(f"in_{side}", lit(True))


def compute_drift_since_last_run(
    profile: DataFrame, root: str, run_id: str
) -> DataFrame | None:
    """Compare a run's profile with the previous one saved under ``root``. Return ``None`` for the first run."""
    prior_runs = [
        run for run in list_saved_runs(profile.sparkSession, root) if run < run_id
    ]
    return (
        compare_profiles(
            read_profile(profile.sparkSession, root, prior_runs[-1]), profile
        )
        if prior_runs
        else None
    )


def summarize_completeness_drift(drift: DataFrame) -> DataFrame:
    """Pivot a comparison of completeness profiles to one row per column, flagging drift in missing share or mean."""
    output_metrics = {
        "rows": ("row_count", "bigint"),
        "missing": ("missing_count", "bigint"),
        "mean": ("mean_value", "double"),
    }
    metric_aggs = (
        expr(
            f"{sql_type}(max({side}_value) FILTER (WHERE metric = '{metric}')) AS {side}_{name}"
        )
        for name, (metric, sql_type) in output_metrics.items()
        for side in ("old", "new")
    )
    drifted = expr(
        "bool_or(drifted AND metric IN ('missing_share', 'mean_value')) AS drifted"
    )
    return drift.groupBy(*PROFILE_KEY).agg(*metric_aggs, drifted)


def compute_amount_drift(
    order_items: DataFrame, orders: DataFrame, old_year: int, new_year: int, root: str
) -> DataFrame:
    """Profile two years' prices and freight, save both profiles under ``root`` and compare them."""
    order_years = filter_orders_by_year(orders, old_year, new_year).selectExpr(
        "order_id", "year(order_purchase_timestamp) AS year"
    )
    order_lines = skew_join(order_items, order_years.distinct(), "order_id").select(
        "year", *_AMOUNT_COLUMNS
    )
    periods = [str(old_year), str(new_year)]
    profiles = checkpointed(profile_numeric_by_group(order_lines, "year", periods))
    metrics = [
        "row_count",
        "try_divide(null_count + non_finite_count, row_count) AS missing_share",
        "distinct_count",
        *(f"{name}_value AS {name}" for name in ("min", "max", "mean", "stddev")),
        "p50 AS median",
    ]
    old, new = (
        save_profile(
            profiles.where(col("table_name") == period).selectExpr(
                "column_name", *metrics
            ),
            root,
            period,
        )
        for period in periods
    )
    return compare_profiles(old, new, ["column_name"])


def compute_category_mix_drift(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Measure month-over-month drift in the category distribution of order lines, by purchase month.

    ``mix_distance`` is the total variation distance, from 0 to 1. Both it and ``new_categories`` are null
    if the previous month has no order lines.
    """
    monthly_counts = (
        join_orders(join_product_category(order_items, products), orders)
        .groupBy(month_start("purchase_date").alias("month"), "product_category_name")
        .count()
    )
    # Emit each count twice: as its own month's value and as the next month's baseline.
    stack_expr = "stack(2, month, count, 0L, add_months(month, 1), 0L, count) AS (month_start, now, before)"
    paired_counts = (
        monthly_counts.selectExpr("product_category_name", stack_expr)
        .groupBy("month_start", "product_category_name")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    month_window = Window.partitionBy("month_start")
    return (
        paired_counts.withColumns(
            {
                "line_count": F.sum("now").over(month_window),
                "lines_before": F.sum("before").over(month_window),
            }
        )
        .where("line_count > 0")
        .groupBy("month_start", "line_count")
        .agg(
            expr(
                "sum(abs(now / line_count - try_divide(before, lines_before))) / 2 AS mix_distance"
            ),
            expr("sum(if(lines_before > 0, int(before = 0), NULL)) AS new_categories"),
        )
    )


def compute_price_distribution_drift(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    old_year: int,
    new_year: int,
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between two years' prices for each category sold in both."""
    priced_items = join_product_category(
        order_items.where(is_finite("price")), products
    )
    order_lines = join_orders(
        priced_items, filter_orders_by_year(orders, old_year, new_year)
    )
    return ks_distance(
        order_lines,
        ["product_category_name"],
        "price",
        year("purchase_date") == new_year,
    )
