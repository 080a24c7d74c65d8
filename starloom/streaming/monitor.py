"""Streaming data quality checks on order changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starloom.functions.dates import event_date, hours_between
from starloom.operators.joins import flag_match, without_match
from starloom.quality.rules import AcceptedValues, NotNull
from starloom.storage.standing import prune_static_tables, standing_tables
from starloom.storage.tables import AppendTable, KeyedTable
from starloom.streaming.runtime import StreamJob, create_foreach_batch_job


def monitor_order_changes(
    order_changes: DataFrame,
    customers: DataFrame,
    root: str,
    accepted_statuses: Sequence[str],
    late_hours: int = 24,
) -> StreamJob:
    """Count changes per day: in total, incomplete, with an invalid status, with an unknown customer, and late.

    Per-change check results are stored in ``<root>/verdicts``, which is also used to deduplicate changes
    however late they are redelivered. Duplicates share a received date, so only the batch's date range is checked.
    """
    spark = order_changes.sparkSession
    not_null_rule = NotNull(
        "changes", ["customer_id", "order_status", "order_purchase_timestamp"]
    )
    metrics = {
        "change_count": lit(True),
        "incomplete_count": not_null_rule.fails(),
        "bad_status_count": AcceptedValues(
            "changes", ["order_status"], values=accepted_statuses
        ).fails(),
        "unknown_customer_count": expr("customer_id IS NOT NULL AND NOT has_account"),
        "late_count": hours_between("changed_at", "received_at") > late_hours,
    }
    daily_schema = ", ".join(
        ["received_date date", *(f"{name} bigint" for name in metrics)]
    )
    results = AppendTable(
        spark, f"{root}/verdicts", f"change_id bigint, {daily_schema}"
    )
    daily_counts = KeyedTable(spark, f"{root}/table", daily_schema, ["received_date"])
    keys = {"accounts": "customer_id"}
    static_tables = standing_tables(
        spark,
        root,
        lambda: {"accounts": customers.select("customer_id").distinct()},
        keys,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.withColumn("received_date", event_date("received_at"))
        min_date, max_date = changes.select(
            F.min("received_date"), F.max("received_date")
        ).first()
        processed_df = results.read().where(
            col("received_date").between(min_date, max_date)
        )
        new_changes = without_match(changes.distinct(), processed_df, "change_id")
        lookups = prune_static_tables(static_tables, keys, batch_df)
        flagged_df = flag_match(
            new_changes, lookups["accounts"], "customer_id", "has_account"
        )
        results.append(
            flagged_df.withColumns(
                {name: flag.cast("bigint") for name, flag in metrics.items()}
            ),
            batch_id,
        )
        daily_counts.accumulate(results.read(batch_id), batch_id)

    return create_foreach_batch_job(
        order_changes, root, process_batch, daily_counts.read
    )
