"""The five dimensions of the sales star schema.

Strings are compared exactly and business keys are not assumed to be unique: a person with two addresses,
or a product listed under two categories, has two dimension members.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from starloom.functions.dates import calendar_parts, event_date
from starloom.functions.text import NO_LABEL, normalize_label
from starloom.operators.centroids import centroids
from starloom.operators.dimensions import (
    DimensionSpec,
    build_dimension,
    dimension_members,
)
from starloom.operators.joins import lookup
from starloom.operators.rows import Tables
from starloom.storage.workspace import materialize, materialize_all


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


CUSTOMER = DimensionSpec(
    name="dim_customer",
    source="customers",
    attributes=_identity_mapping(
        "customer_unique_id", "customer_city", "customer_state", "zip_prefix", "geo_key"
    ),
    key="customer_key",
)
PRODUCT = DimensionSpec(
    name="dim_product",
    source="products",
    attributes=_identity_mapping("product_id", "category"),
    key="product_key",
)
SELLER = DimensionSpec(
    name="dim_seller",
    source="sellers",
    attributes=_identity_mapping(
        "seller_id", "seller_city", "seller_state", "zip_prefix", "geo_key"
    ),
    key="seller_key",
)

DIMENSION_KEYS = {
    "dim_geolocation": "geo_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_seller": "seller_key",
    "dim_date": "date_key",
}
BUSINESS_KEYS = {
    "dim_customer": "customer_unique_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
}

# Sentinel just outside the 32-bit range of zip prefixes.
_NULL_ZIP_KEY = 2**31


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """Compute one centroid per zip prefix, including null. Outliers are kept, and the prefix itself is the key."""
    zip_prefix = col("geolocation_zip_code_prefix").alias("zip_prefix")
    zip_centroids = centroids(
        geolocation, zip_prefix, "geolocation_lat", "geolocation_lng"
    )
    return zip_centroids.selectExpr(
        "zip_prefix",
        "latitude",
        "longitude",
        f"coalesce(zip_prefix, {_NULL_ZIP_KEY}) AS geo_key",
    )


def known_zips(geolocation: DataFrame) -> DataFrame:
    """Materialize the zip lookup that ``add_geo_key`` needs, for jobs that don't store the full dimension.

    There are few zips regardless of the sample count, so materializing them avoids shuffling the addresses.
    """
    return materialize(
        dim_geolocation(geolocation).select("zip_prefix", "geo_key"), "known-zips"
    )


def add_geo_key(df: DataFrame, zip_column: str, dim_geo: DataFrame) -> DataFrame:
    """Add ``zip_prefix`` and ``geo_key``, both null where the zip has no location sample."""
    return lookup(df, dim_geo, {zip_column: "zip_prefix"}, ["zip_prefix", "geo_key"])


def add_english_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add a normalized English ``category``, one row per distinct translation, or ``N/A`` if there is none."""
    labels = translation.select(
        "product_category_name",
        normalize_label("product_category_name_english").alias("category"),
    )
    return lookup(
        products, labels.distinct(), "product_category_name", ["category"]
    ).fillna(NO_LABEL, ["category"])


def dim_customer(customers: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per person and address. Unknown zips in a city count as one address."""
    return build_dimension(
        add_geo_key(customers, "customer_zip_code_prefix", dim_geo), CUSTOMER
    )


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product and category."""
    return build_dimension(add_english_category(products, translation), PRODUCT)


def dim_seller(sellers: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Build the seller dimension: one row per seller and address."""
    return build_dimension(
        add_geo_key(sellers, "seller_zip_code_prefix", dim_geo), SELLER
    )


def build_customer_members(customers: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Build the rows of ``dim_customer`` without their surrogate keys."""
    return dimension_members(
        add_geo_key(customers, "customer_zip_code_prefix", dim_geo), CUSTOMER
    )


def build_product_members(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Build the rows of ``dim_product`` without their surrogate keys."""
    return dimension_members(add_english_category(products, translation), PRODUCT)


def build_seller_members(sellers: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Build the rows of ``dim_seller`` without their surrogate keys."""
    return dimension_members(
        add_geo_key(sellers, "seller_zip_code_prefix", dim_geo), SELLER
    )


def dim_date(
    df: DataFrame, timestamp_column: str = "order_purchase_timestamp"
) -> DataFrame:
    """Build the date dimension: one row per date in the input, keyed as ``yyyymmdd``. Gaps are not filled."""
    dates = (
        df.where(isnotnull(timestamp_column))
        .select(event_date(timestamp_column).alias("purchase_date"))
        .distinct()
    )
    with_date_parts = dates.select("purchase_date", *calendar_parts("purchase_date"))
    return with_date_parts.withColumn(
        "date_key", expr("year * 10000L + month * 100 + day")
    )


def build_fact_dimensions(sources: Tables, dim_geo: DataFrame) -> dict[str, DataFrame]:
    """Build the four dimensions that the fact table references, keyed by name. Two in turn reference ``dim_geo``."""
    return {
        "dim_customer": dim_customer(sources["customers"], dim_geo),
        "dim_product": dim_product(sources["products"], sources["translation"]),
        "dim_seller": dim_seller(sources["sellers"], dim_geo),
        "dim_date": dim_date(sources["orders"]),
    }


def build_dimensions(sources: Tables) -> dict[str, DataFrame]:
    """Build all five dimensions, keyed by name, for jobs that don't store them.

    The geolocation, product and seller dimensions are materialized so that Spark knows their actual sizes
    and doesn't shuffle the order lines for a dimension that is small enough to broadcast.
    """
    dim_geo = materialize(dim_geolocation(sources["geolocation"]), "dim-geolocation")
    dimensions = {"dim_geolocation": dim_geo} | build_fact_dimensions(sources, dim_geo)
    return dimensions | materialize_all(
        {name: dimensions[name] for name in ("dim_product", "dim_seller")}, "dimensions"
    )
