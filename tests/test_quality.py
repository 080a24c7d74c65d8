"""Test data quality rules, profiles and estimates in cases the SQL comparisons do not cover."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from starloom.operators.sketches import (
    distinct_estimate,
    build_theta_sketch,
    find_heavy_hitters,
)
from starloom.quality.anomalies import detect_daily_volume_anomalies
from starloom.quality.checks import add_failed_checks, run_checks
from starloom.quality.drift import compare_profiles
from starloom.quality.profile_store import read_profile, save_profile, list_saved_runs
from starloom.quality.profiles import basic_profile, estimate_profile, exact_profile
from starloom.quality.rules import rules_from_config
from starloom.queries import analytics, quality
from starloom.queries.sql import expand_includes
from starloom.sources.schemas import SOURCE_SCHEMAS
from tests.comparison import assert_rows_equal, connect
from tests.made_up import NAN, at, read_export_rows

RULES = [
    {"check": "not_null", "table": "child", "columns": ["a", "b"]},
    {"check": "unique_key", "table": "child", "columns": ["a", "b"]},
    {
        "check": "primary_key",
        "table": "child",
        "columns": ["a", "b"],
        "name": "identity",
    },
    {
        "check": "references",
        "table": "child",
        "columns": ["a", "b"],
        "parent": "parent",
        "parent_columns": ["x", "y"],
    },
    {
        "check": "accepted_values",
        "table": "child",
        "columns": ["b"],
        "values": ["z"],
        "allow_null": False,
    },
]


def test_rules_on_composite_keys(spark):
    tables = {
        "child": spark.createDataFrame(
            [("x|y", "z"), ("x", "y|z"), ("x", "y|z"), ("x", None)],
            "a string, b string",
        ),
        "parent": spark.createDataFrame(
            [("x|y", "z"), ("x|y", "z"), ("x", None)], "x string, y string"
        ),
    }
    rules = rules_from_config(RULES)
    assert_rows_equal(
        run_checks(tables, rules).select("check_name", "checked_rows", "failed_rows"),
        [
            ("not_null", 4, 1),
            ("unique_key", 4, 2),
            ("identity", 4, 3),
            ("references", 4, 2),
            ("accepted_values", 4, 3),
        ],
    )
    assert_rows_equal(
        add_failed_checks(tables, "child", rules),
        [
            ("x|y", "z", ""),
            *[("x", "y|z", "unique_key,identity,references,accepted_values")] * 2,
            ("x", None, "not_null,identity,accepted_values"),
        ],
    )


@pytest.mark.parametrize("mistake", [{"check": "uniqe_key"}, {"columns": "a"}])
def test_invalid_rule_config_is_rejected(mistake):
    with pytest.raises(ValueError):
        rules_from_config([{**RULES[0], **mistake}])


@pytest.fixture
def mixed(spark):
    rows = [
        (2**60, 0.0, "a", at("2018-01-01"), None),
        (2**60 + 1, -0.0, "", None, None),
        (None, NAN, None, None, None),
    ]
    schema = "big bigint, `odd.name` double, text string, time timestamp_ntz, void int"
    return {"t": spark.createDataFrame(rows, schema)}


def test_profiles_distinguish_near_equal_values(mixed):
    expected = [
        ("big", 1, 2),
        ("odd.name", 0, 2),
        ("text", 1, 2),
        ("time", 2, 1),
        ("void", 3, 0),
    ]
    for profile_fn in (basic_profile, exact_profile, estimate_profile):
        assert_rows_equal(
            profile_fn(mixed).select("column_name", "null_count", "distinct_count"),
            expected,
        )
    assert_rows_equal(estimate_profile(mixed), exact_profile(mixed))


def test_saved_profiles_are_immutable(spark, mixed, tmp_path):
    profile = exact_profile(mixed)
    root = str(tmp_path)
    save_profile(profile, root, "first")
    save_profile(profile.limit(1), root, "second")
    with pytest.raises(Exception, match="already exists"):
        save_profile(profile.limit(1), root, "first")
    assert list_saved_runs(spark, root) == ["first", "second"]
    assert_rows_equal(read_profile(spark, root, "first"), profile)
    assert (
        compare_profiles(read_profile(spark, root, "first"), profile)
        .where("drifted")
        .isEmpty()
    )


def test_compare_profiles_detects_drift(spark):
    schema = "column_name string, mean double, rows int"
    old_df = spark.createDataFrame(
        [("a", -100.0, 100), ("b", 0.0, None), ("gone", None, None)], schema
    )
    new_df = spark.createDataFrame(
        [("a", -90.0, 102), ("b", 1.0, None), ("added", None, 1)], schema
    )
    assert_rows_equal(
        compare_profiles(
            old_df, new_df, ["column_name"], thresholds={"rows": 0.01}
        ).drop("old_value", "new_value"),
        [
            ("a", "mean", 0.1, False),
            ("a", "rows", 0.02, True),
            ("b", "mean", None, True),
            ("b", "rows", None, False),
        ]
        + [
            (column, metric, None, True)
            for column in ("gone", "added")
            for metric in ("mean", "rows")
        ],
    )


@pytest.mark.parametrize(
    "last_day, verdict", [(26, "none"), (27, "high"), (14, "none"), (13, "low")]
)
def test_daily_volume_at_threshold_is_not_anomalous(spark, last_day, verdict):
    counts = [23, 17] * 6 + [20] * 16 + [last_day]
    timestamps = [
        (at("2018-01-01") + timedelta(day),)
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    actual = detect_daily_volume_anomalies(
        spark.createDataFrame(timestamps, "order_purchase_timestamp timestamp_ntz")
    )
    assert_rows_equal(
        actual.where("baseline_mean IS NOT NULL").drop("purchase_date"),
        [(last_day, 20.0, 2.0, verdict)],
    )


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def estimated_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_profile_is_within_tolerance(spark, estimated_dir):
    rows = read_export_rows(estimated_dir, "order_items")
    profile = {
        row.column_name: row
        for row in quality.profile_approx(spark, estimated_dir).collect()
    }
    for index, name in enumerate(SOURCE_SCHEMAS["order_items"].names):
        stats, values = profile[name], [
            row[index] for row in rows if row[index] is not None
        ]
        distinct_count = len({"NaN" if value != value else value for value in values})
        assert (stats.row_count, stats.null_count) == (
            len(rows),
            len(rows) - len(values),
        )
        assert stats.distinct_estimate == pytest.approx(distinct_count, rel=0.03)
        finite_values = np.array(
            [
                value
                for value in values
                if not isinstance(value, str) and np.isfinite(value)
            ]
        )
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75), (stats.p25, stats.p50, stats.p75)
        ):
            assert (estimate is None) == (len(finite_values) == 0)
            if estimate is not None:
                assert (finite_values < estimate).sum() <= (quantile + 0.002) * len(
                    finite_values
                ) + 1
                assert (finite_values <= estimate).sum() >= (quantile - 0.002) * len(
                    finite_values
                ) - 1


def assert_heavy_hitters(estimates, counts, total):
    assert {
        key
        for key, count in counts.items()
        if key is not None and count >= 0.005 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            key is not None
            and counts[key] >= 0.004 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_heavy_hitters_in_order_items(spark, estimated_dir):
    rows = read_export_rows(estimated_dir, "order_items")
    actual = quality.approx_heavy_keys(spark, estimated_dir).collect()
    for index, column in ((0, "order_id"), (2, "product_id"), (3, "seller_id")):
        estimates = {key: estimate for name, key, estimate in actual if name == column}
        assert_heavy_hitters(estimates, Counter(row[index] for row in rows), len(rows))


def test_heavy_hitters_at_frequency_thresholds(spark):
    key_expr = """CASE WHEN id % 1000 < 5 THEN 'in' WHEN id % 1000 < 9 AND id > 5 THEN 'out'
                  WHEN id % 2 = 0 THEN string(id) END"""
    actual = find_heavy_hitters(
        spark.range(400_000).selectExpr(f"{key_expr} AS k"), ["k"]
    ).drop("column_name")
    assert_heavy_hitters(
        dict(actual.collect()), Counter({"in": 2000, "out": 1599}), 400_000
    )


def test_approx_distinct_buyers_is_within_tolerance(spark, estimated_dir):
    buyers_sql = expand_includes("""
        SELECT customer_state, unnest(['month', 'year', 'all']) AS kind,
               unnest([month_start, make_date(year, 1, 1), NULL]) AS start, customer_unique_id
        FROM {{shared/purchases}}""")
    with connect(estimated_dir) as connection:
        sql = f"SELECT customer_state, kind, start, count(DISTINCT customer_unique_id) FROM ({buyers_sql}) GROUP BY ALL"
        expected = {row[:3]: row[3] for row in connection.sql(sql).fetchall()}
    actual = {
        row[:3]: row[3]
        for row in analytics.approx_distinct_buyers(spark, estimated_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_distinct_estimates_ignore_order_and_duplicates(spark):
    ids_df = spark.range(300_000)
    estimate, estimate_with_duplicates = (
        df.select(distinct_estimate(build_theta_sketch("id"))).first()[0]
        for df in (ids_df, ids_df.union(ids_df).repartition(3))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(300_000, rel=0.03)
