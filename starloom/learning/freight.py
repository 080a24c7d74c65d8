"""Impute freight charges, because order lines without one are excluded from the sales fact table."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    when,
)

from starloom.analytics.geography import with_route_km
from starloom.functions.geo import to_point
from starloom.functions.numbers import (
    finite_or_null,
    is_finite,
    linear_score,
    log_scale,
)
from starloom.learning.features import feature_vector
from starloom.operators.joins import skew_join
from starloom.operators.rows import least_per_key
from starloom.plans.lines import dated_orders
from starloom.storage.workspace import checkpointed, materialize

# Number of order lines at which a product's own correction has the same weight as the global model.
_SMOOTHING_LINES = 20
_BAND_KM = 50
_PRICE_BANDS_PER_LOG_UNIT = 10


def predict_freight(
    order_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    training_cutoff: date = date(2019, 1, 1),
) -> DataFrame:
    """Return ``predicted_freight`` for lines with ``missing`` freight and ``held_out`` lines from the cutoff onward.

    A linear model on distance and price is fitted in one pass. Each product's smoothed mean residual
    is added as a proxy for weight and volume, which the source data doesn't record.
    """
    line_set = (
        when(finite_or_null("freight_value").isNull(), "missing")
        .when(col("purchase_date") < training_cutoff, "training")
        .otherwise("held_out")
    )
    enriched_lines = _with_date_and_distance(
        order_items.where(is_finite("price")), orders, customers, sellers, geolocation
    )
    lines = checkpointed(
        enriched_lines.select(*order_items.columns, "km", line_set.alias("line_set"))
    )
    is_training = col("line_set") == "training"
    predictions = lines.withColumn(
        "prediction", _fit_freight_model(lines.where(is_training))
    )
    correction = expr(
        f"sum(freight_value - prediction) / (count(*) + {_SMOOTHING_LINES}) AS correction"
    )
    corrections = predictions.where(is_training).groupBy("product_id").agg(correction)
    return skew_join(
        predictions.where(~is_training), corrections, "product_id", "left"
    ).selectExpr(
        *order_items.columns,
        "line_set",
        "greatest(nanvl(prediction + coalesce(correction, 0), 0), 0) AS predicted_freight",
    )


def _fit_freight_model(train_df: DataFrame) -> Column:
    """Regress freight on ``km`` and ``price`` using binned means, and return the prediction expression.

    The model is piecewise linear with one slope per unit of log price, so mistyped prices don't distort normal ones.
    """
    bins = checkpointed(
        train_df.groupBy(
            floor(col("km") / _BAND_KM),
            floor(log_scale("price") * _PRICE_BANDS_PER_LOG_UNIT),
        ).agg(
            count("*").alias("lines"),
            *(avg(name).alias(name) for name in ("km", "price", "freight_value")),
        )
    )
    # Collects at most 710 knots, as that is the logarithm of the largest double.
    knots = sorted(
        knot for (knot,) in bins.select(floor(log_scale("price"))).distinct().collect()
    )
    if not knots:
        return lit(0.0)
    price_basis = (
        least(greatest(log_scale("price") - knot, lit(0.0)), lit(1.0)) for knot in knots
    )
    features = [col("km"), isnull("km"), col("price") <= 0, *price_basis]
    regression = LinearRegression(
        labelCol="freight_value", weightCol="lines", regParam=1e-6
    )
    model = regression.fit(
        bins.select("freight_value", "lines", feature_vector(*features))
    )
    return linear_score(features, model.coefficients.toArray(), model.intercept)


def _with_date_and_distance(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Return each line of a dated order exactly once, with its ``purchase_date`` and shipping distance ``km``."""
    deduped_orders = least_per_key(
        dated_orders(orders), ["order_id"], ["purchase_date", "customer_id"]
    )
    customer_zips = customers.groupBy("customer_id").agg(
        F.min("customer_zip_code_prefix").alias("customer_zip_code_prefix")
    )
    seller_zips = sellers.groupBy("seller_id").agg(
        F.min("seller_zip_code_prefix").alias("seller_zip_code_prefix")
    )
    # Use medians, because outliers shift a zip prefix's mean location by hundreds of kilometers.
    median_coords = (
        percentile_approx(finite_or_null(name), 0.5, 100)
        for name in ("geolocation_lat", "geolocation_lng")
    )
    by_zip = geolocation.groupBy(col("geolocation_zip_code_prefix").alias("zip_prefix"))
    zip_points = materialize(
        by_zip.agg(to_point(*median_coords).alias("point")), "zip-points"
    )
    lines = skew_join(lines, seller_zips, "seller_id", "left")
    return with_route_km(
        skew_join(
            lines,
            skew_join(deduped_orders, customer_zips, "customer_id", "left"),
            "order_id",
        ),
        zip_points,
    )
