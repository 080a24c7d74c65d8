"""Test the ML models for row coverage, held-out performance against baselines, and data leakage."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, xxhash64, year

from starloom.learning.categories import predict_categories
from starloom.learning.demand import forecast_demand
from starloom.learning.freight import predict_freight
from starloom.learning.recommendations import owned_products, recommend
from starloom.learning.repeat_purchase import predict_repeat_purchase
from starloom.queries import learning
from starloom.queries.sql import expand_includes
from starloom.sources.parquet import read_sources
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    measure_shuffle_bytes,
)

FREIGHT_LINES_SQL = expand_includes("""
    SELECT i.*, CASE WHEN freight_value IS NULL OR NOT isfinite(freight_value) THEN 'missing'
                     WHEN year < 2019 THEN 'training' ELSE 'held_out' END AS line_set
    FROM shop_order_items i JOIN (SELECT order_id, min(year) AS year FROM {{shared/dated_orders}} GROUP BY ALL)
    USING (order_id) WHERE isfinite(price)""")
CATALOGUE_SQL = """
    SELECT product_id, min(product_category_name) AS known_category,
           known_category IS NULL OR right(product_id, 1) IN ('0', '1') AS is_asked
    FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id"""
BUYERS_SQL = expand_includes(
    """
    SELECT customer_unique_id, (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(amount) AS revenue
    FROM {{shared/priced_items}} JOIN {{shared/purchases}} USING (order_id) GROUP BY customer_unique_id"""
)
DAILY_LINES_SQL = expand_includes(
    """
    WITH lines AS (
        SELECT * FROM shop_order_items JOIN {{shared/dated_orders}} USING (order_id)
        JOIN {{shared/categories}} USING (product_id) WHERE product_category_name IS NOT NULL)
    SELECT product_category_name, DATE '2019-01-01' + n::INT AS forecast_date,
           count(*) FILTER (purchase_date = forecast_date) AS actual_lines,
           count(*) FILTER (purchase_date = DATE '2018-12-25' + n::INT % 7) AS last_week
    FROM lines, range(28) days(n) GROUP BY product_category_name, n HAVING min(year) < 2019"""
)
RETURNING_BUYERS_SQL = expand_includes("""
    SELECT customer_unique_id, count(DISTINCT order_id) FILTER (purchase_date < '2018-10-01') AS order_count,
           bool_or(purchase_date - DATE '2018-10-01' BETWEEN 0 AND 179) AS bought_again
    FROM {{shared/purchases}} GROUP BY customer_unique_id HAVING order_count > 0""")

COVERAGE = {
    "freight_model": (
        "predicted_freight",
        "BETWEEN 0 AND 1e9",
        f"FROM ({FREIGHT_LINES_SQL}) WHERE line_set <> 'training'",
    ),
    "missing_category_model": (
        "predicted_category",
        "IS NOT NULL",
        f"SELECT * EXCLUDE (is_asked) FROM ({CATALOGUE_SQL}) WHERE is_asked",
    ),
    "customer_segments": ("segment", "BETWEEN 0 AND 4", BUYERS_SQL),
    "category_demand_forecast": (
        "forecast_lines",
        "BETWEEN 0 AND 1e9",
        f"SELECT * EXCLUDE (last_week) FROM ({DAILY_LINES_SQL})",
    ),
    "repeat_purchase_model": (
        "repeat_probability",
        "BETWEEN 0 AND 1",
        RETURNING_BUYERS_SQL,
    ),
}


@pytest.fixture(params=["small_dir", "medium_dir"])
def ample_dir(request):
    return request.getfixturevalue(request.param)


def query_scalar(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()[0][0]


@pytest.mark.parametrize(
    "folder", ["tiny_dir", "awkward_dir", "miniature_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", COVERAGE)
def test_every_row_gets_a_valid_prediction(spark, request, name, folder):
    data_dir, (prediction_col, valid_condition, expected_sql) = (
        request.getfixturevalue(folder),
        COVERAGE[name],
    )
    result = getattr(learning, name)(spark, data_dir)
    assert_matches_sql(result.drop(prediction_col), expected_sql, data_dir)
    assert_rows_equal(
        result.where(f"({prediction_col} {valid_condition}) IS NOT TRUE"), []
    )


def test_freight_model_beats_median_baseline(spark, ample_dir):
    held_out = (
        learning.freight_model(spark, ample_dir)
        .where("line_set = 'held_out'")
        .toPandas()
    )
    median = query_scalar(
        ample_dir,
        f"SELECT median(freight_value) FROM ({FREIGHT_LINES_SQL}) WHERE line_set = 'training'",
    )
    errors = [
        abs(held_out.freight_value - prediction).mean()
        for prediction in (held_out.predicted_freight, median)
    ]
    assert errors[0] <= 0.5 * errors[1]


def test_category_model_beats_majority_class_baseline(spark, ample_dir):
    held_out = learning.missing_category_model(spark, ample_dir).dropna().toPandas()
    majority_class = query_scalar(
        ample_dir,
        f"SELECT mode(known_category) FROM ({CATALOGUE_SQL}) WHERE NOT is_asked",
    )
    accuracy = (held_out.known_category == held_out.predicted_category).mean()
    assert accuracy >= max(0.3, 2 * (held_out.known_category == majority_class).mean())


def test_segments_have_low_within_cluster_variance(spark, ample_dir):
    buyers = learning.customer_segments(spark, ample_dir).toPandas()
    features = np.log1p(
        buyers[["recency_days", "order_count", "revenue"]].clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(buyers.segment) == set(range(5))
    centroids = np.array(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert ((features - centroids[buyers.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, ample_dir):
    forecast = learning.category_demand_forecast(spark, ample_dir).toPandas()
    baseline_sse = query_scalar(
        ample_dir,
        f"SELECT sum((actual_lines - last_week) ^ 2) FROM ({DAILY_LINES_SQL})",
    )
    assert (
        (forecast.actual_lines - forecast.forecast_lines) ** 2
    ).sum() <= 0.8 * baseline_sse


def test_repeat_purchase_model_meets_auc_threshold(spark, ample_dir):
    buyers = learning.repeat_purchase_model(spark, ample_dir).toPandas()
    num_positive = buyers.bought_again.sum()
    num_negative = (~buyers.bought_again).sum()
    u_statistic = (
        buyers.repeat_probability.rank()[buyers.bought_again].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert u_statistic / (num_positive * num_negative) >= 0.7


def replace_where(df, column, condition, value):
    return df.withColumn(column, expr(f"if({condition}, {value}, {column})"))


def test_held_out_freight_does_not_leak(spark, small_dir):
    sources = read_sources(
        spark,
        small_dir,
        ["order_items", "orders", "customers", "sellers", "geolocation"],
    )
    order_years = (
        sources["orders"]
        .groupBy("order_id")
        .agg(year(F.min("order_purchase_timestamp")).alias("year"))
    )
    items_with_year = sources["order_items"].join(order_years, "order_id")
    perturbed_items = replace_where(
        items_with_year, "freight_value", "year >= 2019", "freight_value + 99"
    )
    predictions = predict_freight(
        **{**sources, "order_items": perturbed_items.drop("year")}
    )
    assert_rows_equal(
        predictions.drop("freight_value"),
        predict_freight(**sources).drop("freight_value"),
    )


def test_held_out_categories_do_not_leak(spark, small_dir):
    products, order_items = read_sources(
        spark, small_dir, ["products", "order_items"]
    ).values()
    is_held_out = "endswith(product_id, '0')"
    original, perturbed = (
        predict_categories(catalogue, order_items, expr(is_held_out)).drop(
            "known_category"
        )
        for catalogue in (
            products,
            replace_where(products, "product_category_name", is_held_out, "'secret'"),
        )
    )
    assert_rows_equal(original, perturbed)


def test_orders_after_cutoff_do_not_leak(spark, small_dir):
    table_names = ["order_items", "orders", "products", "customers"]
    order_items, orders, products, customers = read_sources(
        spark, small_dir, table_names
    ).values()
    before_2019 = orders.where("order_purchase_timestamp < '2019-01-01'")
    before_cutoff = orders.where("order_purchase_timestamp < '2018-10-01'")
    assert_rows_equal(
        *(
            forecast_demand(order_items, history, products).drop("actual_lines")
            for history in (orders, before_2019)
        )
    )
    assert_rows_equal(
        *(
            predict_repeat_purchase(history, customers).drop("bought_again")
            for history in (orders, before_cutoff)
        )
    )


def test_recommendations_match_brute_force_scoring(spark, many_tasks):
    rng = random.Random(2)
    catalogue = [f"p{number:02d}" for number in range(60)]
    baskets = {
        f"u{n}": set(rng.sample(catalogue[n % 5 * 10 :][:14], rng.randint(1, 6)))
        for n in range(300)
    }
    baskets |= {"nearly_all": set(catalogue[3:]), "all": set(catalogue)}
    buyer_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )

    def score(basket, product):
        confidences = (
            pair_counts[item, product] / (buyer_counts[item] + 20)
            for item in basket
            if pair_counts[item, product] > 1
        )
        return max([buyer_counts[product] / len(baskets), *confidences])

    expected = [
        (buyer, rank, product, score(basket, product))
        for buyer, basket in baskets.items()
        for rank, product in enumerate(
            sorted(buyer_counts.keys() - basket, key=lambda p: (-score(basket, p), p))[
                :10
            ],
            1,
        )
    ]
    purchases = [
        (buyer, product) for buyer, basket in baskets.items() for product in basket
    ]
    actual = recommend(
        spark.createDataFrame(purchases, "customer_unique_id string, product_id string")
    )
    assert {row.reason for row in actual.collect()} == {
        "best_seller",
        "bought_together",
    }
    assert_rows_equal(actual.drop("reason"), expected)


def test_every_buyer_gets_up_to_ten_unpurchased_products(spark, any_dir):
    purchases = set(
        owned_products(
            **read_sources(spark, any_dir, ["order_items", "orders", "customers"])
        ).collect()
    )
    recommendations = (
        learning.product_recommendations(spark, any_dir)
        .select("customer_unique_id", "product_id")
        .collect()
    )
    catalogue = {product for _, product in purchases}
    purchase_counts = Counter(buyer for buyer, _ in purchases)
    assert purchases.isdisjoint(recommendations) and len(set(recommendations)) == len(
        recommendations
    )
    expected = Counter(
        {
            buyer: min(10, len(catalogue) - count)
            for buyer, count in purchase_counts.items()
        }
    )
    assert Counter(buyer for buyer, _ in recommendations) == +expected


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, medium_dir
):
    order_items, orders, customers = read_sources(
        spark, medium_dir, ["order_items", "orders", "customers"]
    ).values()
    purchases = owned_products(order_items, orders, customers)
    is_held_out = pmod(xxhash64(*purchases.columns), 10) == 0
    train_baskets = defaultdict(set)
    held_out = set(purchases.where(is_held_out).collect())
    for buyer, product in purchases.where(~is_held_out).collect():
        train_baskets[buyer].add(product)
    best_sellers = [
        product
        for product, _ in Counter(
            p for basket in train_baskets.values() for p in basket
        ).most_common(300)
    ]
    candidates = {
        buyer: [p for p in best_sellers if p not in basket]
        for buyer, basket in train_baskets.items()
    }
    baseline = {
        (buyer, product)
        for buyer, products in candidates.items()
        for product in products[:10]
    }
    personalized = set(
        recommend(purchases.where(~is_held_out)).select(*purchases.columns).collect()
    )
    assert len(personalized & held_out) > 3 * len(baseline & held_out)


def test_recommendations_use_co_purchases_across_orders(spark):
    purchases = [
        (f"u{n}", product) for n in range(30) for product in ("tent", "stove")
    ] + [("new", "tent")]
    purchases += [(f"v{n}", "soap") for n in range(35)]
    order_items = spark.createDataFrame(
        purchases, "customer_id string, product_id string"
    ).selectExpr(
        "customer_id || product_id AS order_id",
        "*",
        "customer_id AS customer_unique_id",
    )
    orders = order_items.selectExpr(
        "order_id",
        "customer_id",
        "TIMESTAMP_NTZ '2018-01-01' AS order_purchase_timestamp",
    )
    customers = order_items.selectExpr(
        "customer_id", "customer_unique_id", "'SP' AS customer_state"
    )
    recommendations = recommend(
        owned_products(order_items.select("order_id", "product_id"), orders, customers),
        k=1,
    )
    assert (
        recommendations.where("customer_unique_id = 'new'").first().product_id
        == "stove"
    )


def overlapping_baskets(spark, id_bytes):
    """Generate purchases for 100 buyers, each with 15 of 40 products whose IDs have a random suffix."""
    basket_rng = random.Random(3)
    id_rng = random.Random(4)
    catalogue = [
        f"{number:02d}{id_rng.randbytes(id_bytes // 2).hex()}" for number in range(40)
    ]
    purchases = [
        (f"u{n}", product)
        for n in range(100)
        for product in basket_rng.sample(catalogue, 15)
    ]
    return spark.createDataFrame(
        purchases, "customer_unique_id string, product_id string"
    )


def test_recommendations_are_shuffled_without_product_ids(spark, many_tasks):
    short_id_shuffle, long_id_shuffle = (
        measure_shuffle_bytes(recommend(overlapping_baskets(spark, id_bytes)))
        for id_bytes in (0, 2000)
    )
    assert long_id_shuffle - short_id_shuffle < 3 * 40 * 2000


def test_ranking_a_buyer_across_tasks_gives_same_recommendations(spark, monkeypatch):
    purchases = overlapping_baskets(spark, 0).where(
        "customer_unique_id < 'u5' OR product_id < '10'"
    )
    expected = recommend(purchases).collect()
    monkeypatch.setattr("starloom.learning.recommendations._ONE_TASK_DEPTH", 22)
    assert_rows_equal(recommend(purchases), expected)
