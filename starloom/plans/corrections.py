"""A persisted sales fact table that is updated incrementally with order line corrections.

Batch 0 is the initial load. Each later batch appends fact rows for the changed lines, tagged with their
change; a line that no longer yields a fact row gets an incomplete row as a tombstone. Reads resolve each line
to its latest change (merge-on-read), so a batch's cost depends on its own lines and the earlier corrections.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starloom.operators.joins import with_match
from starloom.operators.key_filter import KeyFilter
from starloom.operators.rows import (
    Tables,
    latest_per_key,
    get_tables_session,
    split_incomplete,
)
from starloom.plans.dimensions import DIMENSION_KEYS
from starloom.plans.facts import FACT_COLUMNS, resolve_lines, resolve_orders
from starloom.plans.incremental import NULL_CHANGE_COLUMNS, Batches
from starloom.plans.refresh import store_dimensions
from starloom.sources.schemas import CHANGE_LOGS, CHANGE_ORDER
from starloom.storage.lookups import BUCKET_COLUMN
from starloom.storage.standing import prune_static_tables, standing_tables
from starloom.storage.tables import AppendTable
from starloom.storage.workspace import new_temp_path, work_scope, materialize

_LINE_KEY = CHANGE_LOGS["order_items"][1]
_LOOKUP_KEYS = {
    "order_keys": "order_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
}


def apply_line_corrections(
    sources: Tables, batches: Batches, root: str, customer_match: str = "address"
) -> Tables:
    """Write the model on the first run, apply pending batches of line changes, and return the current tables.

    The fact table also includes ``order_item_id`` and ``last_change_id``, which is null for an unchanged line.
    """
    spark = get_tables_session(sources)

    def build_static_tables() -> Tables:
        dimensions = store_dimensions(sources, new_temp_path(spark, "dimensions"))
        orders = resolve_orders(sources, dimensions, customer_match)
        return dimensions | {
            "order_keys": orders.select("order_id", "customer_key", "date_key")
        }

    static_tables = standing_tables(spark, root, build_static_tables, _LOOKUP_KEYS)
    full_tables = {name: df.drop(BUCKET_COLUMN) for name, df in static_tables.items()}
    initial_fact, _ = split_incomplete(
        _build_fact_rows(
            sources["order_items"].selectExpr("*", *NULL_CHANGE_COLUMNS), full_tables
        ),
        FACT_COLUMNS,
    )
    fact_table = AppendTable(spark, f"{root}/fact_sales", initial_fact.schema)
    fact_table.append(initial_fact, 0)
    for batch_id, changes in sorted(batches.items()):
        if not fact_table.has(batch_id):
            with work_scope(spark):
                lines = materialize(
                    _get_unapplied_changes(fact_table.read_after(0), changes),
                    "corrected-lines",
                )
                fact_table.append(
                    _build_fact_rows(
                        lines, prune_static_tables(static_tables, _LOOKUP_KEYS, lines)
                    ),
                    batch_id,
                )
    return {name: full_tables[name] for name in DIMENSION_KEYS} | {
        "fact_sales": _get_current_fact_rows(fact_table)
    }


def _build_fact_rows(lines: DataFrame, tables: Tables) -> DataFrame:
    return resolve_lines(lines, tables["order_keys"], tables).select(
        *FACT_COLUMNS, "order_item_id", *CHANGE_ORDER
    )


def _get_unapplied_changes(corrections: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each line's latest change, unless it or a newer one is already stored. Deleted lines get a null price."""
    stored = corrections.select(*_LINE_KEY, *CHANGE_ORDER, lit(True).alias("is_stored"))
    latest = latest_per_key(
        changes.unionByName(stored, allowMissingColumns=True),
        _LINE_KEY,
        [*CHANGE_ORDER, "is_stored"],
    )
    return latest.where("is_stored IS NULL").withColumn(
        "price", when(~col("is_deleted"), col("price"))
    )


def _get_current_fact_rows(fact_table: AppendTable) -> DataFrame:
    corrections = fact_table.read_after(0)
    latest = latest_per_key(
        corrections.select(*_LINE_KEY, *CHANGE_ORDER), _LINE_KEY, CHANGE_ORDER
    )
    corrected, _ = split_incomplete(
        with_match(corrections, latest, "change_id"), FACT_COLUMNS
    )
    current = (
        KeyFilter(corrections, _LINE_KEY)
        .without_match(fact_table.read(0))
        .union(corrected)
    )
    return current.drop("changed_at").withColumnRenamed("change_id", "last_change_id")
