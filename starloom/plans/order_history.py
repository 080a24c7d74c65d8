"""Facts from the order change log: milestones, status transitions, a daily snapshot and revenue restatements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, inline, max_by, struct

from starloom.functions.dates import event_date, hours_between, month_start
from starloom.functions.numbers import line_cents
from starloom.operators.joins import flag_match
from starloom.operators.ordered import last_before, sliced_window
from starloom.operators.rows import latest_per_key
from starloom.plans.lines import filter_priced_lines, join_orders
from starloom.sources.schemas import CHANGE_ORDER

MILESTONES = ("approved", "shipped", "delivered", "canceled")


def build_order_milestones(order_changes: DataFrame) -> DataFrame:
    """Build an accumulating snapshot: when each order first reached each milestone, and its hours to delivery."""
    changes = order_changes.select(
        "order_id", "order_status", "order_purchase_timestamp", *CHANGE_ORDER
    ).distinct()
    milestone_exprs = {
        f"{status}_at": f"min(if(order_status = '{status}', changed_at, NULL))"
        for status in MILESTONES
    }
    per_order = changes.groupBy("order_id").agg(
        count("*").alias("change_count"),
        max_by(
            struct("order_status", "order_purchase_timestamp"), struct(*CHANGE_ORDER)
        ).alias("latest"),
        *(expr(sql).alias(name) for name, sql in milestone_exprs.items()),
    )
    return per_order.selectExpr(
        "order_id",
        "change_count",
        "latest.order_status AS current_status",
        "latest.order_purchase_timestamp AS purchased_at",
        *milestone_exprs,
    ).withColumn("hours_to_deliver", hours_between("purchased_at", "delivered_at"))


def count_status_transitions(order_changes: DataFrame) -> DataFrame:
    """Count consecutive order changes by ``from_status`` and ``to_status``, with the ``mean_hours`` between them.

    Transitions that repeat a status or go backwards indicate a fault in the upstream system.
    """
    return (
        _steps(order_changes)
        .where("earlier IS NOT NULL")
        .groupBy(
            col("earlier.order_status").alias("from_status"),
            col("order_status").alias("to_status"),
        )
        .agg(
            count("*").alias("change_count"),
            avg(hours_between("earlier.changed_at", "changed_at")).alias("mean_hours"),
        )
    )


def _steps(order_changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add the order's previous status and time as ``earlier`` (null for its first change)."""
    changes = order_changes.select("order_id", "order_status", *CHANGE_ORDER).distinct()
    status_events = changes.withColumn("step", struct("order_status", "changed_at"))
    return sliced_window(
        status_events, ["order_id"], CHANGE_ORDER, earlier=last_before("step")
    )


def build_status_snapshot(order_changes: DataFrame) -> DataFrame:
    """Build a periodic snapshot: the end-of-day ``order_count`` per status, for days with activity in that status.

    Each change adds one to ``arrivals`` for its new status and one to ``departures`` for the previous
    status. A running total of these needs two rows per change instead of one per order and day.
    """
    status_deltas = array(
        expr("struct(order_status, 1 AS arrivals, 0 AS departures)"),
        expr(
            "struct(earlier.order_status, 0 AS arrivals, int(earlier IS NOT NULL) AS departures)"
        ),
    )
    # After aggregation each status has one row per day, so the window partitions stay small.
    cumulative_window = Window.partitionBy("order_status").orderBy("snapshot_date")
    return (
        _steps(order_changes)
        .select(event_date("changed_at").alias("snapshot_date"), inline(status_deltas))
        .where("arrivals + departures > 0")
        .groupBy("snapshot_date", "order_status")
        .agg(
            F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
        )
        .withColumn(
            "order_count",
            F.sum(col("arrivals") - col("departures")).over(cumulative_window),
        )
    )


def revenue_restatement(
    order_items: DataFrame, orders: DataFrame, order_changes: DataFrame
) -> DataFrame:
    """Compare revenue per purchase month between the initial orders snapshot and the latest order versions.

    ``difference`` is the impact of late-arriving and corrected orders on months that were already reported.
    """
    snapshot = flag_match(orders, order_changes, "order_id", "has_changed").selectExpr(
        *orders.columns, "true AS is_exported", "NOT has_changed AS is_current"
    )
    latest = latest_per_key(order_changes, ["order_id"], CHANGE_ORDER).selectExpr(
        *orders.columns, "false", "true"
    )
    return (
        join_orders(
            filter_priced_lines(order_items).withColumn("cents", line_cents()),
            snapshot.union(latest),
        )
        .groupBy(month_start("purchase_date").alias("month_start"))
        .agg(
            expr("sum(if(is_exported, cents, 0)) AS before"),
            expr("sum(if(is_current, cents, 0)) AS after"),
        )
        .selectExpr(
            "month_start",
            "double(before) / 100 AS exported_revenue",
            "double(after) / 100 AS current_revenue",
            "double(after - before) / 100 AS difference",
        )
    )
