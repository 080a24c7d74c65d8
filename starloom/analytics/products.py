"""Product analytics: revenue rankings, ABC classification and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from starloom.functions.numbers import line_cents
from starloom.operators.baskets import find_frequent_itemsets, find_cooccurring_pairs
from starloom.operators.ordered import group_sum, sliced_window, sum_before
from starloom.operators.rows import top_k_per_group
from starloom.plans.lines import filter_priced_lines, join_product_category, join_orders


def top_products(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue for each year and category, breaking ties by product id."""
    product_totals = (
        join_orders(filter_priced_lines(order_items), orders)
        .groupBy(year("purchase_date").alias("year"), "product_id")
        .agg(count("*").alias("line_count"), F.sum(line_cents()).alias("cents"))
    )
    group_cols = ["year", "product_category_name"]
    categorized = join_product_category(product_totals, products).where(
        "product_category_name IS NOT NULL"
    )
    top_k = top_k_per_group(
        categorized, group_cols, "cents", k, ["product_id"], "product_rank"
    )
    return top_k.selectExpr(
        *group_cols,
        "product_rank",
        "product_id",
        "line_count",
        "double(cents) / 100 AS revenue",
    )


def abc_classes(
    order_items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    product_totals = (
        filter_priced_lines(order_items)
        .where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.sum(line_cents()).alias("cents"))
        .where("cents > 0")
    )
    ranked = sliced_window(
        product_totals.withColumn("descending", -col("cents")),
        group=[],
        order=["descending", "product_id"],
        products_before=sum_before(lit(1)),
        cents_before=sum_before("cents"),
        total=group_sum("cents"),
    )
    return ranked.selectExpr(
        "product_id",
        "double(cents) / 100 AS revenue",
        "products_before + 1 AS revenue_rank",
        "double(cents_before + cents) / double(total) AS cumulative_share",
        f"""CASE WHEN cents_before * 100BD < total * {a_percent}BD THEN 'A'
                 WHEN cents_before * 100BD < total * {b_percent}BD THEN 'B' ELSE 'C' END AS abc_class""",
    )


def bought_together(order_items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders and compute their ``lift``."""
    return find_cooccurring_pairs(order_items, "order_id", "product_id").selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "pair_baskets AS pair_orders",
        "a_baskets AS a_orders",
        "b_baskets AS b_orders",
        "double(pair_baskets) * all_baskets / (double(a_baskets) * b_baskets) AS lift",
    )


def frequent_category_sets(
    order_items: DataFrame, products: DataFrame, one_in: int = 1000
) -> DataFrame:
    """Find itemsets of two or more categories with minimum support ``1 / one_in`` and at least two orders."""
    lines = join_product_category(order_items, products)
    return find_frequent_itemsets(
        lines, "order_id", "product_category_name", one_in, min_items=2
    ).selectExpr(
        "array_join(items, '|') AS categories",
        "size(items) AS set_size",
        "baskets AS order_count",
        "support",
    )
