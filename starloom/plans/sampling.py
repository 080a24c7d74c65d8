"""Build a small, referentially consistent sample of the sources for development."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, pmod, xxhash64

from starloom.operators.joins import with_match
from starloom.operators.rows import Tables
from starloom.storage.sinks import write_tables


def write_sample(sources: Tables, root: str, one_in: int = 10) -> dict[str, DataFrame]:
    """Write about one in every ``one_in`` orders under ``root``, with their lines and all referenced rows.

    Orders are sampled by a hash of their id alone, so the sample is deterministic and lines can be
    filtered at scan time, before any shuffle.
    """
    is_sampled = isnotnull("order_id") & (pmod(xxhash64("order_id"), one_in) == 0)
    orders = sources["orders"].where(is_sampled)
    lines = with_match(sources["order_items"].where(is_sampled), orders, "order_id")
    sample = write_tables({"orders": orders, "order_items": lines}, root)
    referenced_tables = {
        "customers": with_match(sources["customers"], sample["orders"], "customer_id"),
        "products": with_match(
            sources["products"], sample["order_items"], "product_id"
        ),
        "sellers": with_match(sources["sellers"], sample["order_items"], "seller_id"),
    }
    sample |= write_tables(referenced_tables, root)
    zips = sample["customers"].selectExpr("customer_zip_code_prefix AS zip")
    zips = zips.union(sample["sellers"].select("seller_zip_code_prefix"))
    lookups = {
        "translation": with_match(
            sources["translation"], sample["products"], "product_category_name"
        ),
        "geolocation": with_match(
            sources["geolocation"], zips, {"geolocation_zip_code_prefix": "zip"}
        ),
    }
    return sample | write_tables(lookups, root)


def compute_order_sizes(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return ``order_rows`` and ``line_count`` for each order id."""
    combined = orders.selectExpr("order_id", "true AS is_order").union(
        order_items.selectExpr("order_id", "false")
    )
    return combined.groupBy("order_id").agg(
        expr("count_if(is_order) AS order_rows"),
        expr("count_if(NOT is_order) AS line_count"),
    )
