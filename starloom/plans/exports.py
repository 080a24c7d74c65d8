"""The star schema denormalized into one wide table, for reporting tools that don't support joins."""

from pyspark.sql import DataFrame

from starloom.functions.dates import calendar_parts
from starloom.functions.numbers import line_total
from starloom.operators.joins import skew_join
from starloom.operators.rows import Tables, split_incomplete
from starloom.plans.dimensions import (
    dim_geolocation,
    add_geo_key,
    build_product_members,
    build_seller_members,
)
from starloom.plans.facts import prefix_location_columns
from starloom.plans.lines import get_purchases
from starloom.plans.reports import star_join
from starloom.storage.workspace import materialize, materialize_all


def build_wide_sales(model: Tables) -> DataFrame:
    """Return one denormalized row per fact row, with customer and seller coordinates."""
    sales = star_join(model, ["dim_product", "dim_customer", "dim_seller", "dim_date"])
    return _denormalize_sales(sales, model["dim_geolocation"])


def build_wide_sales_from_sources(sources: Tables) -> DataFrame:
    """Build the ``build_wide_sales`` output for ``address`` matching, skipping surrogate key generation and lookup."""
    dim_geo = materialize(dim_geolocation(sources["geolocation"]), "dim-geolocation")
    members = {
        "seller_id": prefix_location_columns(
            build_seller_members(sources["sellers"], dim_geo), "seller"
        ),
        "product_id": build_product_members(
            sources["products"], sources["translation"]
        ),
    }
    lines, _ = split_incomplete(sources["order_items"], ["price", "freight_value"])
    for business_key, table in materialize_all(members, "members").items():
        lines = skew_join(lines, table, business_key)
    accounts = prefix_location_columns(
        add_geo_key(sources["customers"], "customer_zip_code_prefix", dim_geo),
        "customer",
    )
    lines = skew_join(lines, get_purchases(sources["orders"], accounts), "order_id")
    return _denormalize_sales(
        lines.select("*", *calendar_parts("purchase_date")), dim_geo
    )


def _denormalize_sales(sales: DataFrame, dim_geo: DataFrame) -> DataFrame:
    for role in ("customer", "seller"):
        coordinates = dim_geo.selectExpr(
            *(
                f"{name} AS {role}_{name}"
                for name in ("geo_key", "latitude", "longitude")
            )
        )
        sales = skew_join(sales, coordinates, f"{role}_geo_key", "left")
    return sales.select(
        *("order_id", "year", "month", "product_id", "category"),
        *(
            "customer_unique_id",
            "customer_state",
            "customer_latitude",
            "customer_longitude",
        ),
        *("seller_id", "seller_state", "seller_latitude", "seller_longitude"),
        line_total().alias("line_total"),
    )
