"""Market basket analysis: co-occurring item pairs and frequent itemsets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    size,
    struct,
)

from starloom.operators.joins import skew_join
from starloom.storage.workspace import checkpointed, materialize


def find_cooccurring_pairs(
    df: DataFrame, basket_col: str, item_col: str, block_size: int = 64
) -> DataFrame:
    """Find the exact set of item pairs that co-occur in at least two baskets, for any basket size.

    Returns ``item_a < item_b``, the number of baskets containing both items (``pair_baskets``) and each
    item (``a_baskets``, ``b_baskets``), and the total basket count (``all_baskets``).

    Uses the prefix filter from set-similarity joins (Chaudhuri et al., ICDE 2006): a pair that shares
    two baskets still shares one after each item's largest basket is excluded. An item's largest basket
    is therefore skipped during pair generation if it exceeds ``block_size``, and candidate pairs are
    looked up in it afterwards. This makes the cost of a very large basket linear rather than quadratic.
    """
    non_null_df = df.select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    ).dropna()
    basket_items = checkpointed(non_null_df.distinct())
    sizes = _basket_sizes(basket_items, block_size)
    sized_df = skew_join(basket_items, sizes.drop("baskets"), "basket", "left")
    large_basket_items = materialize(
        sized_df.where("size IS NOT NULL"), "large-baskets"
    )
    largest_baskets = large_basket_items.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("aside")
    )
    prefix_items = skew_join(sized_df, largest_baskets, "item", "left").where(
        "NOT (basket <=> aside.basket)"
    )
    pairs = _add_excluded_basket_counts(
        _count_pairs(prefix_items, block_size), large_basket_items
    )
    item_counts = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = skew_join(
            pairs,
            item_counts.withColumnRenamed("count", f"{side}_baskets"),
            {f"item_{side}": "item"},
        )
    return pairs.withColumn("all_baskets", sizes.select(F.sum("baskets")).scalar())


def _basket_sizes(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Return the ``size`` of each large ``basket``, plus a null-basket row counting the small ones in ``baskets``."""
    sizes = (
        basket_items.groupBy("basket")
        .count()
        .groupBy(expr(f"if(count > {block_size}, basket, NULL)").alias("basket"))
        .agg(F.max("count").alias("size"), count("*").alias("baskets"))
    )
    return materialize(sizes, "basket-sizes")


def _count_pairs(df: DataFrame, block_size: int) -> DataFrame:
    """Count shared baskets per item pair, splitting large baskets into blocks to spread them across tasks."""
    num_blocks = f"int(coalesce(ceil(size / {block_size}), 1))"
    left = df.selectExpr(
        "basket",
        f"pmod(hash(item), {num_blocks}) AS block",
        "item AS item_a",
        "aside AS aside_a",
    )
    right = df.selectExpr(
        "basket",
        f"explode(sequence(0, {num_blocks} - 1)) AS block",
        "item AS item_b",
        "aside AS aside_b",
    )
    return (
        skew_join(left, right, ["basket", "block"])
        .where("item_a < item_b")
        .groupBy("item_a", "item_b", "aside_a", "aside_b")
        .agg(count("*").alias("counted"))
    )


def _add_excluded_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add co-occurrences from the excluded baskets and keep pairs that share at least two baskets.

    Only the smaller of a pair's two excluded baskets can contain both items: if the larger did, it would
    be the largest basket of both. It is therefore enough to look up the other item in the smaller basket.
    """
    both_excluded = "aside_a IS NOT NULL AND aside_b IS NOT NULL"
    candidates = pairs.where(f"counted >= 2 OR ({both_excluded})").selectExpr(
        "item_a",
        "item_b",
        "counted",
        f"if({both_excluded}, least(aside_a, aside_b).basket, NULL) AS basket",
        "if(aside_a <= aside_b, item_b, item_a) AS item",
    )
    return (
        skew_join(candidates, large_basket_items, ["basket", "item"], "left")
        .selectExpr(
            "item_a", "item_b", "counted + int(size IS NOT NULL) AS pair_baskets"
        )
        .where("pair_baskets >= 2")
    )


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    one_in: int,
    min_baskets: int = 2,
    min_items: int = 1,
) -> DataFrame:
    """Find frequent itemsets of at least ``min_items`` items using FP-Growth.

    An itemset must have a support of at least ``1 / one_in`` and occur in at least ``min_baskets`` baskets.
    Returns the sorted ``items``, the number of ``baskets`` containing them, and their ``support``.
    Each basket is collected into one row of distinct items, so use this for low-cardinality items such as
    categories, and ``find_cooccurring_pairs`` when cardinality grows with the data.
    """
    basket_items = df.select(basket_col, item_col).dropna()
    baskets = checkpointed(
        basket_items.groupBy(basket_col)
        .agg(collect_set(item_col).alias("items"))
        .select("items")
    )
    has_min_items = size("items") >= min_items
    total_count, eligible_count = baskets.select(
        count("*"), count_if(has_min_items)
    ).first()
    min_freq = max(min_baskets, math.ceil(total_count / one_in))
    if eligible_count < min_freq:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # Subtract 0.5 so that floating-point error can't shift the minimum count by one.
        itemsets = (
            FPGrowth(minSupport=(min_freq - 0.5) / eligible_count)
            .fit(baskets.where(has_min_items))
            .freqItemsets
        )
    return itemsets.where(has_min_items).selectExpr(
        "sort_array(items) AS items",
        "freq AS baskets",
        f"try_divide(freq, {total_count}) AS support",
    )
