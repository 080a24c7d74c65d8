"""Geographic analytics: trade flows, freight cost by distance and seller coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
)

from starloom.functions.geo import arc_km, distance_km, to_point
from starloom.functions.numbers import finite_or_null, line_total
from starloom.operators.centroids import centroids
from starloom.operators.joins import skew_join, with_match, without_match
from starloom.operators.spatial import nearest_distance, join_within_distance
from starloom.plans.lines import join_accounts, filter_priced_lines, join_orders
from starloom.storage.workspace import checkpointed


def zip_points(geolocation: DataFrame) -> DataFrame:
    """Compute each ``zip_prefix``'s centroid ``point`` from finite coordinates, skipping zips that lack either one.

    Checkpointed so that all consumers see identical points and a zip is exactly 0 km from itself.
    """
    zip_prefix = col("geolocation_zip_code_prefix").alias("zip_prefix")
    means = centroids(
        geolocation,
        zip_prefix,
        finite_or_null("geolocation_lat"),
        finite_or_null("geolocation_lng"),
    ).dropna()
    return checkpointed(
        means.select("zip_prefix", to_point("latitude", "longitude").alias("point"))
    )


def with_route_km(df: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``km``, the distance between the seller and customer zips, or null if either has no coordinates."""
    for role in ("seller", "customer"):
        endpoints = points.selectExpr(
            f"zip_prefix AS {role}_zip_code_prefix", f"point AS {role}_point"
        )
        df = skew_join(df, endpoints, f"{role}_zip_code_prefix", "left")
    return df.withColumn("km", distance_km("seller_point", "customer_point")).drop(
        "seller_point", "customer_point"
    )


def _join_shipment_lines(
    order_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    origin_col: str,
) -> DataFrame:
    """Join priced lines to their customer account, with one row per distinct seller ``origin_col`` value."""
    lines = skew_join(
        filter_priced_lines(order_items),
        sellers.select("seller_id", origin_col).distinct(),
        "seller_id",
    )
    return join_orders(lines, join_accounts(orders, customers))


def state_trade_flows(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate line count, revenue and mean freight by seller state and customer state.

    ``destination_share`` is the flow's fraction of all lines shipped to that customer state.
    """
    destination_total = F.sum("line_count").over(Window.partitionBy("customer_state"))
    return (
        _join_shipment_lines(order_items, orders, customers, sellers, "seller_state")
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("line_count"),
            F.sum(line_total()).alias("revenue"),
            avg("freight_value").alias("mean_freight"),
        )
        .withColumn("destination_share", col("line_count") / destination_total)
    )


def freight_by_distance(
    order_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    band_km: int = 100,
) -> DataFrame:
    """Aggregate line count, mean distance and mean freight by distance band. Unknown distances get a null band."""
    lines = _join_shipment_lines(
        order_items, orders, customers, sellers, "seller_zip_code_prefix"
    )
    return (
        with_route_km(lines, zip_points(geolocation))
        .groupBy(expr(f"int(floor(km / {band_km}) * {band_km})").alias("band_km"))
        .agg(
            count("*").alias("line_count"),
            avg("km").alias("mean_km"),
            avg("freight_value").alias("mean_freight"),
        )
    )


def sellers_within_radius(
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    radius_km: int = 50,
) -> DataFrame:
    """Return account count, seller count within the radius and nearest-seller distance per geocoded customer zip."""
    points = zip_points(geolocation)
    account_counts = customers.groupBy(
        col("customer_zip_code_prefix").alias("zip_prefix")
    ).agg(count_distinct("customer_id").alias("account_count"))
    customer_zips = checkpointed(
        account_counts.join(points.withColumnRenamed("point", "place"), "zip_prefix")
    )
    seller_locations = checkpointed(_aggregate_seller_locations(sellers, points))
    served = checkpointed(
        join_within_distance(customer_zips, seller_locations, radius_km)
        .groupBy("zip_prefix", "account_count")
        .agg(
            (F.sum("settled_sellers") + count_distinct("roaming_seller")).alias(
                "sellers"
            ),
            arc_km(F.min("chord")).alias("nearest_km"),
        )
    )
    unmatched = without_match(customer_zips, served, "zip_prefix")
    unserved = unmatched.join(
        nearest_distance(unmatched, seller_locations, "zip_prefix"),
        "zip_prefix",
        "left",
    ).drop("place")
    return served.unionByName(unserved, allowMissingColumns=True).selectExpr(
        "zip_prefix",
        "account_count",
        f"coalesce(sellers, 0) AS sellers_within_{radius_km}km",
        "nearest_km AS nearest_seller_km",
    )


def _aggregate_seller_locations(sellers: DataFrame, points: DataFrame) -> DataFrame:
    """Pre-aggregate seller locations while preserving exact distinct seller counts.

    Single-location sellers are reduced to a count per zip. Only multi-location sellers keep their id.
    """
    seller_zips = (
        sellers.selectExpr("seller_id", "seller_zip_code_prefix AS zip_prefix")
        .dropna()
        .distinct()
    )
    geocoded = with_match(seller_zips, points, "zip_prefix")
    multi_location = geocoded.groupBy("seller_id").count().where("count > 1")
    return (
        skew_join(
            geocoded,
            multi_location.selectExpr("seller_id", "seller_id AS roaming_seller"),
            "seller_id",
            "left",
        )
        .groupBy("zip_prefix", "roaming_seller")
        .agg(count_if(isnull("roaming_seller")).alias("settled_sellers"))
        .join(points.withColumnRenamed("point", "site"), "zip_prefix")
        .drop("zip_prefix")
    )
