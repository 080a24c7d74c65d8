"""Test that query plans scale: scans are pruned, broadcasts are bounded and skewed keys are split."""

import pytest
from pyspark.sql.functions import col, expr, input_file_name, lit, spark_partition_id

from starloom.operators.dimensions import resolve_keys
from starloom.operators.joins import skew_join
from starloom.operators.key_filter import KeyFilter
from starloom.operators.ordered import sliced_window, sum_before
from starloom.operators.temporal import as_of_join
from starloom.plans.dimensions import build_dimensions
from starloom.plans.facts import build_model, resolve_goods, resolve_orders
from starloom.plans.rejects import find_rejected_lines
from starloom.plans.reports import star_join
from starloom.queries import analytics, model
from starloom.sources.parquet import read_sources
from starloom.storage.sinks import write_table
from tests.comparison import assert_rows_equal, get_physical_plan, measure_shuffle_bytes
from tests.settings import MANY_TASKS_CONF, SIMULATED_SCALE_CONF

NUM_ROWS = 90_000


@pytest.fixture
def small_is_large(configure):
    configure(SIMULATED_SCALE_CONF)


def max_partition_share(df, group_by=None):
    """Return the fraction of rows in the largest partition, or in the largest ``group_by`` group if given."""
    sizes = [
        n
        for _, n in df.groupBy(spark_partition_id() if group_by is None else group_by)
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def hot(salt, num_keys):
    """Return a SQL expression that generates ``num_keys`` keys, assigning about a third of the rows to the first."""
    return f"md5(string(if(pmod(xxhash64(id, {salt}), 3) = 0, 0, pmod(hash(id, {salt}), {num_keys}))))"


@pytest.fixture
def hot_shop(spark, miniature_dir):
    """Build skewed synthetic sources where one order, product, seller and customer ID each fill a third of a column."""

    def create_table(num_rows, *columns):
        return spark.range(0, num_rows, 1, 16).selectExpr(*columns)

    unique_id = "md5(string(id))"
    timestamp = "TIMESTAMP_NTZ '2018-01-01' + make_dt_interval(0, 0, int(id), 0)"
    return read_sources(spark, miniature_dir) | {
        "order_items": create_table(
            NUM_ROWS,
            f"{hot(1, 9000)} AS order_id",
            "int(id) AS order_item_id",
            f"{hot(2, 3000)} AS product_id",
            f"{hot(3, 3000)} AS seller_id",
            "sqrt(id) AS price",
            "ln(1 + id) AS freight_value",
        ),
        "orders": create_table(
            9000,
            f"{unique_id} AS order_id",
            f"{hot(4, 3000)} AS customer_id",
            "'created' AS order_status",
            f"{timestamp} AS order_purchase_timestamp",
        ),
        "customers": create_table(
            3000,
            f"{unique_id} AS customer_id",
            f"{unique_id} AS customer_unique_id",
            "1001 AS customer_zip_code_prefix",
            "'a' AS customer_city",
            "'SP' AS customer_state",
        ),
        "products": create_table(
            3000, f"{unique_id} AS product_id", "'livros' AS product_category_name"
        ),
        "sellers": create_table(
            3000,
            f"{unique_id} AS seller_id",
            "1001 AS seller_zip_code_prefix",
            "'a' AS seller_city",
            "'SP' AS seller_state",
        ),
    }


def test_report_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(model.top_categories(spark, tiny_dir))
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan
    assert "order_status" not in plan and "order_item_id" not in plan
    assert "TakeOrderedAndProject" in plan


def test_only_date_dimension_is_always_broadcast(spark, tiny_dir, many_tasks):
    assert (
        get_physical_plan(model.fact_sales(spark, tiny_dir)).count("BroadcastExchange")
        == 1
    )


def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        analytics.top_products_per_category(spark, tiny_dir)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_unlike_native_join(hot_shop, small_is_large, how):
    order_items = hot_shop["order_items"]
    item_counts = order_items.groupBy("order_id").count().where("count > 0")

    def measure_skew(joined_df):
        return max_partition_share(joined_df.checkpoint())

    assert measure_skew(order_items.join(item_counts, "order_id", how)) > 0.3
    assert measure_skew(skew_join(order_items, item_counts, "order_id", how)) < 0.1


@pytest.mark.parametrize("match", ["address", "person"])
def test_all_fact_joins_split_hot_keys(hot_shop, small_is_large, tmp_path, match):
    fact_df = build_model(hot_shop, match)["fact_sales"]
    assert len(fact_df.collect()) == NUM_ROWS
    skew_join_nodes = [
        line
        for line in get_physical_plan(fact_df).splitlines()
        if "Join(skew=true)" in line
    ]
    for key in ("order_id", "product_id", "seller_id", "customer_id"):
        assert any(key in line for line in skew_join_nodes), key
    assert (
        max_partition_share(write_table(fact_df, str(tmp_path)), input_file_name())
        < 0.1
    )


def test_find_rejected_lines_splits_hot_keys(hot_shop, small_is_large):
    rejected_df = find_rejected_lines(hot_shop)
    assert rejected_df.collect() == []
    assert get_physical_plan(rejected_df).count("Join(skew=true)") == 4


def test_sliced_window_splits_skewed_group(hot_shop, small_is_large):
    numbered_df = sliced_window(
        hot_shop["order_items"], ["seller_id"], ["price"], earlier=sum_before(lit(1))
    )
    assert max_partition_share(numbered_df.where("earlier >= 0")) < 0.05


def test_as_of_join_avoids_row_explosion_on_hot_key(spark, small_is_large):
    timeline = spark.range(NUM_ROWS).selectExpr(
        "'hot' AS key", "id * 2 AS since", "id AS state"
    )
    df = spark.range(NUM_ROWS).selectExpr("'hot' AS key", "id * 2 + 1 AS asked")
    assert (
        as_of_join(df, timeline, "key", "asked", "since")
        .where("state = asked DIV 2")
        .count()
        == NUM_ROWS
    )


def test_large_partition_is_written_by_multiple_tasks(
    hot_shop, small_is_large, tmp_path
):
    order_items = hot_shop["order_items"].withColumn("month", expr("order_item_id % 3"))
    assert (
        max_partition_share(
            write_table(order_items, str(tmp_path), ["month"]), input_file_name()
        )
        < 0.1
    )


def test_many_to_many_customer_join_is_split_at_default_thresholds(hot_shop, configure):
    configure(MANY_TASKS_CONF | {"spark.sql.shuffle.partitions": "32"})
    overrides = {"customer_unique_id": lit("hot"), "customer_city": col("customer_id")}
    sources = hot_shop | {
        "customers": hot_shop["customers"]
        .limit(1000)
        .withColumns(overrides)
        .checkpoint()
    }
    assert (
        max_partition_share(
            resolve_orders(sources, build_dimensions(sources), "person")
        )
        < 0.2
    )


def test_many_to_many_seller_join_is_split_at_default_thresholds(hot_shop, configure):
    configure(MANY_TASKS_CONF | {"spark.sql.shuffle.partitions": "32"})
    overrides = {"seller_id": lit("hot"), "seller_city": col("seller_id")}
    sources = hot_shop | {
        "sellers": hot_shop["sellers"].limit(1000).withColumns(overrides).checkpoint()
    }
    order_items = (
        hot_shop["order_items"]
        .limit(1000)
        .withColumn("seller_id", lit("hot"))
        .checkpoint()
    )
    resolved_df = resolve_goods(order_items, build_dimensions(sources))
    assert resolved_df.count() == 1000 * 1000
    assert max_partition_share(resolved_df) < 0.2


def test_salted_key_resolution_matches_native_join(spark, many_tasks):
    df = spark.range(300).selectExpr("id", "nullif(id % 30, 7) AS person")
    members = spark.range(600).selectExpr(
        "nullif(floor(sqrt(id)), 20) AS person", "id DIV 20 AS member"
    )
    assert_rows_equal(
        resolve_keys(df, {"person": members}),
        df.join(members, "person", "left")["id", "person", "member"],
    )


@pytest.mark.parametrize("threshold, fits", [("16k", True), ("1k", False)])
def test_order_items_are_shuffled_only_when_dimensions_exceed_broadcast_threshold(
    hot_shop, configure, threshold, fits
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    dimensions = build_dimensions(hot_shop)
    resolved_df = resolve_goods(
        hot_shop["order_items"].where("order_item_id < 2000"), dimensions
    )
    fact_df = resolved_df.select(
        "order_item_id", "product_key", "seller_key"
    ).checkpoint()
    sales_df = star_join(
        dimensions | {"fact_sales": fact_df}, ["dim_product", "dim_seller"]
    )
    assert [measure_shuffle_bytes(df) == 0 for df in (resolved_df, sales_df)] == [
        fits,
        fits,
    ]
    assert sales_df.columns[:6] == [
        *fact_df.columns,
        "product_id",
        "category",
        "seller_id",
    ]
    assert_rows_equal(sales_df, resolved_df.select(sales_df.columns))


@pytest.mark.parametrize("count, most_candidates", [(None, 600), (0, 10_000)])
def test_key_filter_is_exact_even_when_saturated(
    spark, many_tasks, count, most_candidates
):
    df = spark.range(10_000).selectExpr("nullif(id % 5000, 7) AS key", "id")
    keys_df = spark.range(300).selectExpr("nullif(int(id DIV 2), 9) AS key")
    key_filter = KeyFilter(keys_df, ["key"], count)
    assert_rows_equal(key_filter.with_match(df), df.join(keys_df, "key", "left_semi"))
    assert_rows_equal(
        key_filter.without_match(df), df.join(keys_df, "key", "left_anti")
    )
    assert key_filter.candidates(df).count() <= most_candidates
