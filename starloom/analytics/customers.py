"""Customer analytics, aggregated across all accounts of each unique customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    when,
)

from starloom.functions.dates import month_number, month_start
from starloom.functions.numbers import from_cents, line_cents
from starloom.operators.distributions import rank_values, value_counts
from starloom.operators.graph import connected_components
from starloom.operators.joins import skew_join
from starloom.operators.sketches import (
    distinct_estimate,
    build_theta_sketch,
    merge_theta_sketches,
)
from starloom.plans.lines import filter_priced_lines, get_purchases
from starloom.storage.workspace import checkpointed

# Measure expression for each score, signed so that higher is better.
_RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "monetary_score": "revenue",
}


def compute_customer_metrics(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame, amount: Column
) -> DataFrame:
    """Compute ``recency_days``, distinct order count and total ``amount`` for each customer with priced lines.

    Recency is relative to the latest purchase date across all customers. The result is checkpointed for reuse.
    """
    order_totals = (
        filter_priced_lines(order_items)
        .groupBy("order_id")
        .agg(F.sum(amount).alias("amount"))
    )
    metrics = checkpointed(
        skew_join(get_purchases(orders, customers), order_totals, "order_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max("purchase_date").alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            F.sum("amount").alias("revenue"),
        )
    )
    recency = datediff(metrics.select(F.max("last_day")).scalar(), "last_day")
    return metrics.select(
        "customer_unique_id", recency.alias("recency_days"), "order_count", "revenue"
    )


def rfm_scores(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame, levels: int = 5
) -> DataFrame:
    """Score each customer from 1 to ``levels`` on recency, frequency and monetary value (RFM).

    Scores are based on the fraction of customers who rank strictly lower, so ties get the same score.
    """
    metrics = compute_customer_metrics(order_items, orders, customers, line_cents())
    stack_args = ", ".join(
        f"'{name}', CAST({measure} AS DECIMAL(38, 0))"
        for name, measure in _RFM_MEASURES.items()
    )
    measures = metrics.selectExpr(
        f"stack({len(_RFM_MEASURES)}, {stack_args}) AS (kind, value)"
    )
    # Scores are monotonic in the value, so collect only each score's lower bound: a few rows at any data size.
    thresholds = (
        rank_values(value_counts(measures, ["kind"], "value"), ["kind"])
        .groupBy("kind", expr(f"1 + {levels} * below DIV total").alias("score"))
        .agg(F.min("value").alias("start"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        measure = expr(_RFM_MEASURES[name])
        candidate_scores = (
            when(measure >= row.start, row.score)
            for row in thresholds
            if row.kind == name
        )
        return array_max(array(lit(1), *candidate_scores))

    scored = metrics.withColumns({name: compute_score(name) for name in _RFM_MEASURES})
    return scored.withColumn("revenue", from_cents("revenue"))


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the retention rate of each monthly cohort by calendar months since first purchase."""
    activity = get_purchases(orders, customers).select(
        "customer_unique_id", month_start("purchase_date").alias("month")
    )
    # After distinct() there is one row per customer and month, so the window partitions stay small.
    cohort_month = F.min("month").over(Window.partitionBy("customer_unique_id"))
    return (
        activity.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_persons"))
        .withColumn(
            "cohort_size",
            F.max("active_persons").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", expr("active_persons / cohort_size"))
    )


def build_monthly_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size theta sketch of ``buyers`` for each state and month."""
    by_month = get_purchases(orders, customers).groupBy(
        "customer_state", month_start("purchase_date").alias("month")
    )
    return by_month.agg(build_theta_sketch("customer_unique_id").alias("buyers"))


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per state for each ``month``, each ``year`` and ``all`` time."""
    periods_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL) AS (period_kind, period_start)"
    return (
        sketches.selectExpr("customer_state", periods_expr, "buyers")
        .groupBy("customer_state", "period_kind", "period_start")
        .agg(distinct_estimate(merge_theta_sketches("buyers")).alias("buyers_estimate"))
    )


def resolve_customer_identities(
    customers: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Group unique customer ids that have ever shared an account, directly or transitively.

    Returns one row per customer, with the group's smallest id as ``group_id`` and its person and account counts.
    """
    columns = ["customer_id", "customer_unique_id"]
    links = (
        customers.select(columns)
        .union(customer_changes.select(columns))
        .dropna()
        .distinct()
    )
    # Link each customer to the account's smallest unique id, which connects them without generating all pairs.
    holders = links.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("holder")
    )
    edges = checkpointed(skew_join(links, holders, "customer_id").drop("customer_id"))
    components = connected_components(edges, "customer_unique_id", "holder")
    nodes = edges.groupBy("customer_unique_id").agg(
        expr("count_if(customer_unique_id = holder) AS accounts")
    )
    labeled_nodes = nodes.join(
        components.withColumnRenamed("node", "customer_unique_id"),
        "customer_unique_id",
        "left",
    )
    component_stats = (
        labeled_nodes.where("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min("customer_unique_id").alias("smallest"),
            count("*").alias("persons"),
            F.sum("accounts").alias("total"),
        )
    )
    return skew_join(labeled_nodes, component_stats, "component", "left").selectExpr(
        "customer_unique_id",
        "coalesce(smallest, customer_unique_id) AS group_id",
        "coalesce(persons, 1) AS person_count",
        "coalesce(total, accounts) AS account_count",
    )
