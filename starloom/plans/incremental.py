"""Incremental loads that update stored tables from the change logs instead of rebuilding them.

Batch 0 of every table is the initial snapshot. Each later batch is applied atomically and at most once (see
``storage.tables``), so an interrupted load can be rerun with the same arguments and resumes at its first
unfinished batch. A batch id must always refer to the same rows, which ``split_log_into_batches`` ensures.
"""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from starloom.functions.dates import in_years, month_start
from starloom.operators.dimensions import build_dimension, new_members
from starloom.operators.joins import flag_match, skew_join, with_match
from starloom.operators.rows import latest_per_key
from starloom.plans.dimensions import CUSTOMER, add_geo_key
from starloom.plans.lines import filter_priced_lines, join_orders
from starloom.quality.checks import enforce_checks
from starloom.quality.rules import PrimaryKey
from starloom.sources.schemas import CHANGE_ORDER
from starloom.storage.files import Journal
from starloom.storage.tables import AppendTable, KeyedTable, PartitionedTable
from starloom.storage.workspace import work_scope, materialize

Batches = Mapping[int, DataFrame]

NULL_CHANGE_COLUMNS = (
    "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
    "CAST(NULL AS BIGINT) AS change_id",
)


def split_log_into_batches(
    changes: DataFrame, root: str, by_year: bool = True
) -> dict[int, DataFrame]:
    """Split a change log into numbered batches for the load at ``root``: one per year received, or a single batch.

    A batch keeps its id from the previous run only if its rows are unchanged. Otherwise it gets a new
    id and is applied again, which is safe because applying a change is idempotent.
    """
    checksum_expr = F.sum(xxhash64(*changes.columns).cast("decimal(20,0)"))
    batch_stats = changes.groupBy(F.year("received_at") if by_year else lit("all")).agg(
        F.count("*"), checksum_expr
    )
    journal = Journal(changes.sparkSession, f"{root}/inputs")
    # Ids start above any year to avoid collisions, since manual batches are often numbered by year.
    previous_run = journal.last() or {"numbers": {}, "next": 10_000}
    id_counter = count(previous_run["next"])
    batch_ids = {}
    batches = {}
    for year, row_count, checksum in sorted(batch_stats.collect()):
        fingerprint = f"{year}:{row_count}:{checksum}"
        batch_ids[fingerprint] = previous_run["numbers"].get(fingerprint) or next(
            id_counter
        )
        batches[batch_ids[fingerprint]] = (
            changes.where(in_years("received_at", year)) if by_year else changes
        )
    journal.add({"numbers": batch_ids, "next": next(id_counter)})
    return batches


def upsert_orders(orders: DataFrame, batches: Batches, root: str) -> DataFrame:
    """Load the orders snapshot, replace each changed order's rows with its latest change, and return the table.

    ``merge_action`` records whether a row was ``kept`` from the snapshot, ``updated``, or ``inserted`` since.
    """
    snapshot = orders.selectExpr("*", "'kept' AS merge_action", *NULL_CHANGE_COLUMNS)
    table = KeyedTable(
        orders.sparkSession, root, snapshot.schema, ["order_id"], CHANGE_ORDER
    )
    table.load(snapshot)
    for batch_id, changes in sorted(batches.items()):
        # Filter the table to the batch's orders first, to avoid shuffling it when the batch is small.
        existing = with_match(
            table.read().where("merge_action <> 'inserted'"), changes, "order_id"
        )
        flagged = flag_match(changes, existing, "order_id", "was_exported")
        table.upsert(
            flagged.withColumn(
                "merge_action", expr("if(was_exported, 'updated', 'inserted')")
            ),
            batch_id,
        )
    return table.read().drop(*CHANGE_ORDER)


def merge_accounts(customers: DataFrame, batches: Batches, root: str) -> DataFrame:
    """Load the accounts snapshot, merge updates and deletes into it, and return the non-deleted accounts.

    A deleted account keeps a tombstone row, so that an older, late-arriving change can't restore it.
    """
    snapshot = customers.selectExpr("*", "false AS is_deleted", *NULL_CHANGE_COLUMNS)
    table = KeyedTable(
        customers.sparkSession, root, snapshot.schema, ["customer_id"], CHANGE_ORDER
    )
    table.load(snapshot)
    for batch_id, changes in sorted(batches.items()):
        table.upsert(changes, batch_id)
    return (
        table.read()
        .where("NOT is_deleted")
        .selectExpr(*customers.columns, "change_id AS last_change_id")
    )


def append_customer_members(
    customers: DataFrame, batches: Batches, dim_geo: DataFrame, root: str
) -> AppendTable:
    """Write the customer dimension and append the new members from each batch.

    Existing rows are never rewritten, so the foreign keys in stored facts stay valid.
    """
    zip_column = "customer_zip_code_prefix"
    initial_dimension = build_dimension(
        add_geo_key(customers, zip_column, dim_geo), CUSTOMER
    )
    table = AppendTable(customers.sparkSession, root, initial_dimension.schema)
    table.append(initial_dimension, 0)
    for batch_id, changes in sorted(batches.items()):
        incoming = add_geo_key(changes.where("NOT is_deleted"), zip_column, dim_geo)
        table.append(new_members(table.read(), incoming, CUSTOMER), batch_id)
    enforce_checks(
        {CUSTOMER.name: table.read()},
        [PrimaryKey(CUSTOMER.name, [CUSTOMER.key], blocking=True)],
    )
    return table


def build_monthly_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return priced lines with their order's status and the first day of its purchase month."""
    lines = join_orders(filter_priced_lines(order_items), orders)
    return lines.select(
        *order_items.columns,
        "order_status",
        month_start("purchase_date").alias("month_start"),
    )


def load_monthly_sales(
    order_items: DataFrame, orders: DataFrame, batches: Batches, root: str
) -> PartitionedTable:
    """Write the lines partitioned by purchase month, then overwrite only the partitions that each batch affects.

    The result equals a full rebuild from each order's latest version: a late-arriving order adds lines,
    and a corrected purchase time moves them to the matching partition.
    """
    spark = orders.sparkSession
    initial_lines = build_monthly_lines(order_items, orders)
    sales = PartitionedTable(
        spark, f"{root}/sales", initial_lines.schema, "month_start"
    )
    versions = AppendTable(
        spark,
        f"{root}/order_versions",
        orders.selectExpr("*", *NULL_CHANGE_COLUMNS).schema,
    )
    sales.replace([], initial_lines.hint("rebalance", "month_start"), 0)
    for batch_id, changes in sorted(batches.items()):
        if not sales.has(batch_id):
            with work_scope(spark):
                _replace_order_lines(
                    sales,
                    order_items,
                    _upsert_order_versions(versions, changes, batch_id),
                    batch_id,
                )
    return sales


def _upsert_order_versions(
    versions: AppendTable, changes: DataFrame, batch_id: int
) -> DataFrame:
    """Store and return the latest version of each order in ``changes``, which may come from an earlier batch."""
    previous = with_match(versions.read_before(batch_id), changes, "order_id")
    versions.append(
        latest_per_key(
            previous.union(changes.select(*previous.columns)),
            ["order_id"],
            CHANGE_ORDER,
        ),
        batch_id,
    )
    return versions.read(batch_id)


def _replace_order_lines(
    sales: PartitionedTable,
    order_items: DataFrame,
    changed_orders: DataFrame,
    batch_id: int,
) -> None:
    """Replace the stored lines of ``changed_orders`` with lines built from their new versions."""
    new_lines = materialize(
        build_monthly_lines(order_items, changed_orders).hint(
            "rebalance", "month_start"
        ),
        "gained-lines",
    )
    old_order_months = skew_join(
        sales.read().select("order_id", "month_start").distinct(),
        changed_orders,
        "order_id",
        "left_semi",
    )
    affected_partitions = (
        old_order_months.select("month_start")
        .union(new_lines.select("month_start"))
        .distinct()
    )
    months = [row.month_start for row in affected_partitions.collect()]
    # Unchanged lines are already partitioned by month on read, so they are written back without a shuffle by month.
    unchanged_lines = skew_join(
        sales.read(months), changed_orders, "order_id", "left_anti"
    )
    sales.replace(months, unchanged_lines.union(new_lines), batch_id)
