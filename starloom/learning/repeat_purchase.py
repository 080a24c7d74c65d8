"""Predict the probability that a buyer makes a repeat purchase."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, exp, expr, floor

from starloom.functions.numbers import linear_score, log_scale
from starloom.learning.features import feature_vector
from starloom.plans.lines import get_purchases
from starloom.storage.workspace import checkpointed

_MEASURES = ("order_count", "recency", "tenure")
# Buyers whose metrics are within about 10% of each other are binned into one weighted training row.
_STEPS_PER_LOG_UNIT = 10


def predict_repeat_purchase(
    orders: DataFrame,
    customers: DataFrame,
    cutoff: date = date(2018, 10, 1),
    horizon_days: int = 180,
) -> DataFrame:
    """Return ``repeat_probability`` and ``bought_again`` within ``horizon_days`` for each buyer before ``cutoff``.

    Outcomes after the cutoff are unknown at prediction time. A logistic regression is therefore trained on a
    snapshot from ``horizon_days`` earlier, whose labels are known, and applied to the snapshot at the cutoff.
    """
    snapshots = checkpointed(
        _build_buyer_snapshots(
            get_purchases(orders, customers),
            {"past": cutoff - timedelta(horizon_days), "today": cutoff},
            horizon_days,
        )
    )
    train_df = checkpointed(
        snapshots.select("past.*")
        .where("order_count > 0")
        .groupBy(
            "bought_again",
            *(floor(log_scale(name) * _STEPS_PER_LOG_UNIT) for name in _MEASURES),
        )
        .agg(count("*").alias("weight"), *(avg(name).alias(name) for name in _MEASURES))
        .select(
            "weight",
            feature_vector(*_feature_columns()),
            col("bought_again").cast("double").alias("label"),
        )
    )
    if train_df.isEmpty():
        # Without training data, assume that each buyer continues at their historical purchase rate.
        probability = expr(
            f"-expm1(-order_count * {horizon_days} / (tenure + {horizon_days}))"
        )
    else:
        model = LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="weight").fit(
            train_df
        )
        probability = 1 / (
            1
            + exp(
                -linear_score(
                    _feature_columns(), model.coefficients.toArray(), model.intercept
                )
            )
        )
    current_snapshot = snapshots.select("customer_unique_id", "today.*").where(
        "order_count > 0"
    )
    return current_snapshot.select(
        "customer_unique_id",
        "order_count",
        "bought_again",
        probability.alias("repeat_probability"),
    )


def _feature_columns() -> list[Column]:
    return [*map(log_scale, _MEASURES), col("recency"), col("order_count") > 1]


def _build_buyer_snapshots(
    purchases: DataFrame, cutoffs: Mapping[str, date], horizon_days: int
) -> DataFrame:
    """Build a struct per buyer and cutoff: point-in-time features and whether they bought within ``horizon_days``."""
    order_aggs, buyer_aggs = [], []
    for name, cutoff in cutoffs.items():
        age_expr = f"datediff(DATE '{cutoff}', purchase_date)"
        order_aggs += [
            f"max({age_expr}) AS {name}_first",
            f"min(if({age_expr} > 0, {age_expr}, NULL)) AS {name}_last",
            f"bool_or({age_expr} BETWEEN {1 - horizon_days} AND 0) AS {name}_again",
        ]
        buyer_aggs.append(
            f"""struct(count_if({name}_first > 0) AS order_count, min({name}_last) AS recency,
                       max({name}_first) AS tenure, bool_or({name}_again) AS bought_again) AS {name}"""
        )
    orders = purchases.groupBy("customer_unique_id", "order_id").agg(
        *map(expr, order_aggs)
    )
    return orders.groupBy("customer_unique_id").agg(*map(expr, buyer_aggs))
