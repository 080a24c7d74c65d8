"""Join a stream of order lines to a stream of orders, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from starloom.operators.fan_out import fan_out_join
from starloom.storage.sinks import run_concurrently
from starloom.storage.tables import AppendTable, LookupTable
from starloom.storage.workspace import materialize
from starloom.streaming.runtime import StreamJob, create_foreach_batch_job


def join_order_lines(order_items: DataFrame, orders: DataFrame, root: str) -> StreamJob:
    """Inner join order lines to orders on ``order_id`` and append the results.

    A match may arrive arbitrarily late, so both streams must be retained in full. Spark's stream-stream
    join would keep them row by row in its state store and process a hot key in a single task. Instead,
    they are written to the tables ``<root>/lines`` and ``<root>/orders``, and each batch appends only its
    new matches: new lines joined to all orders, and new orders joined to earlier lines. Reads of those
    tables are pruned to the parts that can contain the batch's order IDs.
    """
    spark = orders.sparkSession
    combined_df = order_items.withColumn("is_line", lit(True)).unionByName(
        orders.withColumn("is_line", lit(False)), allowMissingColumns=True
    )
    # A row ID distinguishes duplicate orders so the join can distribute them across tasks.
    numbered_orders = orders.withColumn("copy", lit(0).cast("long"))
    lines_table = LookupTable(spark, f"{root}/lines", order_items.schema, "order_id")
    orders_table = LookupTable(
        spark, f"{root}/orders", numbered_orders.schema, "order_id"
    )
    output_table = AppendTable(
        spark, f"{root}/table", combined_df.drop("is_line").schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = batch_df.where("is_line").select(*order_items.columns)
        orders_df = batch_df.where("NOT is_line").select(
            *orders.columns, monotonically_increasing_id().alias("copy")
        )
        new_orders = materialize(orders_df, "new-orders")
        # Commit the output first, so neither lookup table contains this batch when the join runs, even on retry.
        if not output_table.has(batch_id):
            all_orders = materialize(
                orders_table.matching(new_lines), "earlier-orders"
            ).union(new_orders)
            earlier_line_matches = fan_out_join(
                lines_table.matching(new_orders), new_orders, "order_id"
            )
            output_table.append(
                fan_out_join(new_lines, all_orders, "order_id").union(
                    earlier_line_matches
                ),
                batch_id,
            )
        appends = partial(lines_table.append, new_lines, batch_id), partial(
            orders_table.append, new_orders, batch_id
        )
        run_concurrently(spark, *appends)

    return create_foreach_batch_job(
        combined_df.where("order_id IS NOT NULL"),
        root,
        process_batch,
        output_table.read,
    )
