"""Test that each query with a reference SQL statement returns the same result as that statement on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.queries.catalog import get_all_queries
from starloom.queries.sql import list_sql_queries, load_statement
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.made_up import MINIATURE_SHOP, write_exports
from tests.settings import MANY_TASKS_CONF, session_settings

CONF_BY_DATASET = {"small_dir": {}, "awkward_dir": MANY_TASKS_CONF, "empty_dir": {}}
QUERIES_IN_CENTS = (
    *("product_abc_classes", "monthly_revenue_trend", "top_products_per_category"),
    *("customer_rfm", "price_outliers", "revenue_restatement"),
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(spark, name, data_dir):
    result = get_all_queries()[name](spark, data_dir)
    assert [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result)
    ] == []
    assert_matches_sql(result, load_statement(name), data_dir)


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark):
    """Run the selected query comparisons on one dataset concurrently, since each uses only about one core."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with session_settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        yield {
            name: pool.submit(compare, spark, name, data_dir)
            for name in sorted(selected)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_IN_CENTS)
def test_query_matches_sql_with_extreme_price(spark, tmp_path, name):
    order_items = [*MINIATURE_SHOP["order_items"], ("o1", 2, "p1", "s1", 1e18, 0.25)]
    compare(
        spark,
        name,
        write_exports(tmp_path, {**MINIATURE_SHOP, "order_items": order_items}),
    )
