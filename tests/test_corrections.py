"""Test that a small batch of line corrections does not shuffle the stored fact table or the static tables."""

from starloom.plans.corrections import apply_line_corrections
from starloom.sources.parquet import read_sources
from starloom.sources.schemas import TABLE_SCHEMAS
from starloom.storage.standing import prune_static_tables, standing_tables
from tests.comparison import assert_rows_equal, measure_shuffle_bytes
from tests.made_up import at

NUM_LINES = 20_000


def test_unchanged_lines_are_read_without_a_shuffle(
    spark, miniature_dir, tmp_path, many_tasks
):
    order_items = spark.range(NUM_LINES).selectExpr(
        "'o1'", "int(id)", "'p1'", "'s1'", "sqrt(id)", "1D"
    )
    sources = read_sources(spark, miniature_dir) | {
        "order_items": order_items.toDF(*TABLE_SCHEMAS["order_items"].names)
    }
    change = (
        1,
        "o1",
        4,
        "p1",
        "s1",
        9.5,
        1.0,
        False,
        at("2018-02-01"),
        at("2018-02-01"),
    )
    batches = {1: spark.createDataFrame([change], TABLE_SCHEMAS["order_item_changes"])}
    fact = apply_line_corrections(sources, batches, str(tmp_path))["fact_sales"]
    assert measure_shuffle_bytes(fact) < NUM_LINES
    assert fact.count() == NUM_LINES
    assert_rows_equal(
        fact.where("order_item_id IN (4, 9)").select("price", "last_change_id"),
        [(9.5, 1), (3.0, None)],
    )


def test_static_table_is_pruned_without_a_shuffle(spark, tmp_path, many_tasks):
    orders = spark.range(NUM_LINES).selectExpr("string(id) AS order_id")
    keys = {"orders": "order_id"}
    incoming = orders.where("order_id LIKE '%00'")
    pruned = prune_static_tables(
        standing_tables(spark, str(tmp_path), lambda: {"orders": orders}, keys),
        keys,
        incoming,
    )["orders"]
    assert measure_shuffle_bytes(pruned) == 0
    assert (
        set(incoming.collect()) <= set(pruned.collect())
        and pruned.count() < 1.5 * incoming.count()
    )
