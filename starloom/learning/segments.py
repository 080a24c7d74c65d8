"""Segment buyers by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame

from starloom.analytics.customers import compute_customer_metrics
from starloom.functions.numbers import line_total, log_scale
from starloom.learning.features import standardize_features
from starloom.operators.clustering import fit_kmeans


def segment_buyers(
    order_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return each buyer's metrics and ``segment``, assigned by k-means on standardized log-scaled RFM features.

    Log scaling prevents a few very large buyers from forming their own clusters.
    """
    customer_metrics = compute_customer_metrics(
        order_items, orders, customers, line_total()
    )
    features = [log_scale(name) for name in ("recency_days", "order_count", "revenue")]
    return customer_metrics.withColumn(
        "segment",
        fit_kmeans(
            customer_metrics,
            standardize_features(customer_metrics, features),
            num_segments,
            seed,
        ),
    )
