"""Test failure recovery and idempotency of incremental loads, and the development sample."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from starloom.config import RefreshConfig
from starloom.plans import incremental
from starloom.plans.dimensions import dim_geolocation
from starloom.plans.facts import build_model
from starloom.plans.refresh import read_model, refresh_from_sources
from starloom.plans.sampling import write_sample
from starloom.plans.update import apply_change_logs, update_model
from starloom.queries import changes as loads
from starloom.queries.changes import consistent_sample
from starloom.queries.sql import load_statement
from starloom.sources.parquet import read_sources, read_table
from starloom.sources.schemas import TABLE_SCHEMAS
from starloom.storage.tables import PartitionedTable
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    measure_shuffle_bytes,
)
from tests.made_up import at, make_edge_case_shop, read_export_rows, write_exports


def yearly_batches(log):
    return {
        year: log.where(f"year(received_at) = {year}") for year in range(2016, 2021)
    }


def unreadable(df):
    return df.where("raise_error('lost ' || change_id) IS NULL")


def test_merge_resumes_from_first_incomplete_batch(spark, awkward_dir, tmp_path):
    customers = read_table(spark, awkward_dir, "customers")
    batches = yearly_batches(read_table(spark, awkward_dir, "customer_changes"))
    with pytest.raises(Exception, match="lost"):
        incremental.merge_accounts(
            customers, {**batches, 2018: unreadable(batches[2018])}, str(tmp_path)
        )
    resumed = incremental.merge_accounts(
        customers, {**batches, 2017: unreadable(batches[2017])}, str(tmp_path)
    )
    assert_matches_sql(resumed, load_statement("customers_merge"), awkward_dir)
    replayed = incremental.merge_accounts(
        customers, {3000: batches[2017]}, str(tmp_path)
    )
    assert_matches_sql(replayed, load_statement("customers_merge"), awkward_dir)


def test_upsert_orders_is_idempotent(spark, awkward_dir, tmp_path):
    orders, changes = read_sources(
        spark, awkward_dir, ["orders", "order_changes"]
    ).values()
    first_result = incremental.upsert_orders(orders, {1: changes}, str(tmp_path)).drop(
        "merge_action"
    )
    assert_rows_equal(
        incremental.upsert_orders(orders, {2: changes}, str(tmp_path)).drop(
            "merge_action"
        ),
        first_result,
    )


def test_append_customer_members_is_idempotent(spark, awkward_dir, tmp_path):
    table_names = ["customers", "customer_changes", "geolocation"]
    customers, changes, geolocation = read_sources(
        spark, awkward_dir, table_names
    ).values()

    def load_batch(batch_id):
        return incremental.append_customer_members(
            customers, {batch_id: changes}, dim_geolocation(geolocation), str(tmp_path)
        )

    assert_rows_equal(load_batch(1).read(), load_batch(2).read())


def test_corrected_order_moves_partition_without_rewriting_other_months(
    spark, miniature_dir, tmp_path
):
    sources = read_sources(spark, miniature_dir, ["order_items", "orders"])
    correction = (
        1,
        "o3",
        "c4",
        "shipped",
        at("2018-01-02"),
        at("2018-02-01"),
        at("2018-02-01"),
    )
    before = incremental.load_monthly_sales(
        **sources, batches={}, root=str(tmp_path)
    ).read([date(2018, 12, 1)])
    batches = {1: spark.createDataFrame([correction], TABLE_SCHEMAS["order_changes"])}
    sales = incremental.load_monthly_sales(
        **sources, batches=batches, root=str(tmp_path)
    )
    expected = [(date(2018, 1, 1), 2), (date(2018, 6, 1), 1), (date(2018, 12, 1), 5)]
    assert_rows_equal(sales.read().groupBy("month_start").count(), expected)
    assert sales.read([date(2018, 12, 1)]).inputFiles() == before.inputFiles()


def test_monthly_load_resumes_after_failure_between_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sources = read_sources(spark, awkward_dir, ["order_items", "orders"])
    batches = yearly_batches(read_table(spark, awkward_dir, "order_changes"))
    original_replace = PartitionedTable.replace

    def fail_on_2018_batch(table, months, rows, batch):
        if batch == 2018:
            raise OSError("lost")
        original_replace(table, months, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace", fail_on_2018_batch)
        incremental.load_monthly_sales(**sources, batches=batches, root=str(tmp_path))
    sales = incremental.load_monthly_sales(
        **sources, batches={**batches, 3000: batches[2017]}, root=str(tmp_path)
    )
    assert_matches_sql(
        sales.read(), load_statement("fact_incremental_load"), awkward_dir
    )


def test_update_model_is_atomic_and_idempotent(spark, miniature_dir, tmp_path):
    sources = read_sources(spark, miniature_dir)
    root = str(tmp_path)
    initial = (
        refresh_from_sources(sources, RefreshConfig(miniature_dir, root))
        .model["fact_sales"]
        .collect()
    )
    address_change = (
        1,
        "c1",
        "u1",
        2002,
        "moved",
        "RJ",
        False,
        at("2018-02-01"),
        at("2018-02-01"),
    )
    logs = {
        "customers": spark.createDataFrame(
            [address_change], TABLE_SCHEMAS["customer_changes"]
        )
    }

    def fail_after_step(step):
        raise OSError(f"lost after {step}")

    with pytest.raises(OSError):
        update_model(
            apply_change_logs(sources, logs), logs, root, on_step=fail_after_step
        )
    assert_rows_equal(read_model(spark, root)["fact_sales"], initial)
    # These price changes are not in any change log, so only the updated customer's order should be recomputed.
    repriced_sources = apply_change_logs(sources, logs) | {
        "order_items": sources["order_items"].withColumn("price", lit(999.0))
    }
    updated = update_model(repriced_sources, logs, root)["fact_sales"].collect()
    assert [row.order_id for row in updated if row not in initial] == ["o1"] and len(
        updated
    ) == len(initial)
    assert_rows_equal(update_model(repriced_sources, logs, root)["fact_sales"], updated)


def test_only_changed_year_gets_new_batch_id(spark, awkward_dir, tmp_path):
    log = read_table(spark, awkward_dir, "order_changes")
    partial_log = log.where("year(received_at) <> 2018 OR change_id % 2 = 0")
    initial_ids, rerun_ids, updated_ids = (
        incremental.split_log_into_batches(df, str(tmp_path)).keys()
        for df in (partial_log, partial_log, log)
    )
    assert (
        initial_ids == rerun_ids
        and updated_ids - initial_ids == {max(initial_ids) + 1}
        and len(updated_ids) == len(initial_ids)
    )


def test_sample_keeps_a_tenth_of_orders_with_all_their_rows(spark, any_dir):
    order_counts, line_counts = (
        Counter(row[0] for row in read_export_rows(any_dir, name))
        for name in ("orders", "order_items")
    )
    order_ids = order_counts.keys() - {None}
    sample = consistent_sample(spark, any_dir).collect()
    assert abs(len(sample) - len(order_ids) / 10) <= 1.5 * math.sqrt(len(order_ids)) + 1
    assert_rows_equal(
        sample,
        [
            (order_id, order_counts[order_id], line_counts[order_id])
            for order_id in order_ids & {row.order_id for row in sample}
        ],
    )


def test_sample_gives_the_same_fact_rows_as_the_sources(spark, awkward_dir, tmp_path):
    sources = read_sources(spark, awkward_dir)
    sample = write_sample(sources, str(tmp_path / "a"), one_in=3)
    repartitioned_sources = {name: df.repartition(5) for name, df in sources.items()}
    repartitioned_sample = write_sample(
        repartitioned_sources, str(tmp_path / "b"), one_in=3
    )
    assert_rows_equal(repartitioned_sample["orders"], sample["orders"])
    expected = build_model(sources)["fact_sales"].join(
        sample["orders"], "order_id", "left_semi"
    )
    assert_rows_equal(
        build_model(sample)["fact_sales"].select(expected.columns), expected
    )


def test_source_is_read_without_a_shuffle_after_applying_change_log(spark, many_tasks):
    day = at("2018-01-01")
    exported = [
        (f"o{n % 900}" if n else None, "c", "created", day) for n in range(1000)
    ]
    changed = [(order_id, "c", "shipped", day) for order_id in ("o1", "o500", "new")]
    log = spark.createDataFrame(
        [(n, *row, day, day) for n, row in enumerate(changed)],
        TABLE_SCHEMAS["order_changes"],
    )
    orders = apply_change_logs(
        {"orders": spark.createDataFrame(exported, TABLE_SCHEMAS["orders"])},
        {"orders": log},
    )["orders"]
    assert measure_shuffle_bytes(orders) == 0
    assert_rows_equal(
        orders, [row for row in exported if row[0] not in ("o1", "o500")] + changed
    )
