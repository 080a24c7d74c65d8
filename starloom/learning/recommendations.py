"""Item-to-item co-purchase recommendations, supplemented with best sellers.

Purchases are pooled across all of a buyer's orders. Two products are *co-purchased* if at least two buyers
own both. A buyer of ``m`` products needs only the top ``m + k`` entries of any ranked list, because at least
``k`` of those are not already owned. The result is therefore the same as scoring every product.

Pairs and candidates far outnumber purchases, so buyer and product IDs are replaced with numeric surrogate keys
until the top candidates are selected, and candidates are shuffled by buyer as arrays rather than individual rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from starloom.operators.baskets import find_cooccurring_pairs
from starloom.operators.broadcasts import broadcast_if_fits
from starloom.operators.joins import skew_join
from starloom.operators.ordered import sliced_window, sum_before
from starloom.operators.rows import top_k_per_group, union_all
from starloom.plans.lines import join_accounts
from starloom.storage.workspace import materialize

# Added to a product's buyer count so that chance co-purchases among a few buyers don't score highly.
_SHRINKAGE = 20
_FIRST_TIER_SIZE = 16
# Maximum depth at which a single task ranks a buyer's candidates, which number at most depth squared.
_ONE_TASK_DEPTH = 1024


def owned_products(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Each ``customer_unique_id`` and each ``product_id`` that they ever ordered."""
    lines = skew_join(order_items, join_accounts(orders, customers), "order_id")
    return lines.select("customer_unique_id", "product_id").dropna().distinct()


def compute_copurchase_scores(purchases: DataFrame) -> DataFrame:
    """Compute ``score``, the smoothed share of an ``anchor``'s buyers who own each co-purchased ``product_id``."""
    pairs = find_cooccurring_pairs(purchases, "customer_unique_id", "product_id")
    stack_expr = "stack(2, item_a, item_b, a_baskets, item_b, item_a, b_baskets) AS (anchor, product_id, buyers)"
    directed_pairs = pairs.selectExpr(stack_expr, "pair_baskets")
    return directed_pairs.selectExpr(
        "anchor", "product_id", f"pair_baskets / (buyers + {_SHRINKAGE}) AS score"
    )


def recommend(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unowned products for each buyer in ``purchases``, or fewer if not enough remain.

    A product's ``score`` is the greater of its best co-purchase score with an owned product
    (``reason`` is ``bought_together``) and the share of all buyers who own it (``best_seller``).
    """
    purchases = materialize(
        purchases.select("customer_unique_id", "product_id"), "owned-products"
    )
    products = _index_products(purchases)
    product_ids = broadcast_if_fits(
        products.select("product", "product_id"), "product_id"
    )
    buyers = _index_buyers(skew_join(purchases, product_ids, "product_id"), k)
    buyer_count, max_depth = buyers.select(
        count("*"), zeroifnull(F.max("depth"))
    ).first()
    candidate_dfs = [
        _get_copurchase_candidates(buyers, max_depth),
        _get_best_seller_candidates(buyers, products, buyer_count, max_depth),
    ]
    owned_lists = buyers.selectExpr("buyer", "depth", "products", "true AS is_owned")
    candidate_lists = union_all([*candidate_dfs, owned_lists], allow_missing=True)

    fits_single_task = col("depth") <= _ONE_TASK_DEPTH
    top_candidates = _select_top_candidates(
        candidate_lists.where(fits_single_task).drop("depth").repartition("buyer"), k
    )
    if max_depth > _ONE_TASK_DEPTH:
        top_candidates = top_candidates.union(
            _select_top_candidates(candidate_lists.where(~fits_single_task), k)
        )
    # Each buyer has at most k rows, so a regular join can reuse the existing partitioning.
    recommendations = top_candidates.join(
        buyers.select("buyer", "customer_unique_id"), "buyer"
    )
    return skew_join(recommendations, product_ids, "product").selectExpr(
        "customer_unique_id",
        "rank",
        "product_id",
        "score",
        "if(is_best_seller, 'best_seller', 'bought_together') AS reason",
    )


def _index_products(purchases: DataFrame) -> DataFrame:
    """Return each product's buyer ``count`` and a surrogate key ``product`` that preserves ID order."""
    buyer_counts = purchases.groupBy("product_id").count().orderBy("product_id")
    return materialize(
        buyer_counts.withColumn("product", monotonically_increasing_id()),
        "numbered-products",
    )


def _index_buyers(purchases: DataFrame, k: int) -> DataFrame:
    """Return each buyer's surrogate key ``buyer``, owned ``products`` and required ranked-list ``depth``."""
    baskets = purchases.groupBy("customer_unique_id").agg(
        collect_list("product").alias("products")
    )
    new_columns = {
        "buyer": monotonically_increasing_id(),
        "depth": size("products") + k,
    }
    return materialize(baskets.withColumns(new_columns), "numbered-buyers")


def _select_top_candidates(candidate_lists: DataFrame, k: int) -> DataFrame:
    """Select the top ``k`` candidates per buyer, excluding products they already own."""
    exploded_df = candidate_lists.selectExpr(
        "buyer",
        "is_owned",
        "score",
        "popularity",
        "posexplode(products) AS (place, product)",
    )
    max_scores = (
        F.max(get(name, "place")).alias(name) for name in ("score", "popularity")
    )
    candidates = (
        exploded_df.groupBy("buyer", "product")
        .agg(*max_scores, F.max("is_owned").alias("is_owned"))
        .where("is_owned IS NULL")
        .withColumn("score", greatest("score", "popularity"))
        .selectExpr(
            "buyer", "product", "score", "score <=> popularity AS is_best_seller"
        )
    )
    return top_k_per_group(candidates, ["buyer"], "score", k, ["product"], "rank")


def _rank_tier(rank: Column) -> Column:
    """Map a zero-based rank to its tier. Each tier is twice the size of the previous one."""
    return length(F.bin(floor(rank / _FIRST_TIER_SIZE) + 1))


def _build_tiered_lists(
    scores_df: DataFrame, group_cols: list[str], max_depth: int
) -> DataFrame:
    """Collect ``products`` and ``scores`` by descending score per group and ``tier``, with the tier's first rank."""
    sort_key_df = scores_df.withColumn("descending", -col("score"))
    ranked_df = sliced_window(
        sort_key_df, group_cols, ["descending", "product"], place=sum_before(lit(1))
    )
    return (
        ranked_df.where(col("place") < max_depth)
        .groupBy(*group_cols, _rank_tier(col("place")).alias("tier"))
        .agg(
            sort_array(collect_list(struct("place", "product", "score"))).alias("list")
        )
        .selectExpr(
            *group_cols,
            "tier",
            "list[0].place AS first_place",
            "list.product AS products",
            "list.score AS scores",
        )
    )


def _join_lists_to_depth(
    buyers: DataFrame, tiered_lists: DataFrame, join_keys: list[str], score_col: str
) -> DataFrame:
    """Join buyers to ranked lists truncated to their depth. Joining on tier skips the deeper tiers."""
    tiers = explode(sequence(lit(1), _rank_tier(col("depth") - 1)))
    length_expr = "int(depth - first_place)"
    return skew_join(
        buyers.withColumn("tier", tiers), tiered_lists, [*join_keys, "tier"]
    ).selectExpr(
        "buyer",
        "depth",
        f"slice(products, 1, {length_expr}) AS products",
        f"slice(scores, 1, {length_expr}) AS {score_col}",
    )


def _get_copurchase_candidates(buyers: DataFrame, max_depth: int) -> DataFrame:
    """Return the co-purchase candidates for each owned product, truncated to the buyer's depth."""
    anchors = buyers.selectExpr("buyer", "depth", "explode(products) AS anchor")
    scores_df = compute_copurchase_scores(
        anchors.selectExpr("buyer AS customer_unique_id", "anchor AS product_id")
    )
    copurchases = materialize(
        scores_df.withColumnRenamed("product_id", "product"), "companions"
    )
    return _join_lists_to_depth(
        anchors,
        _build_tiered_lists(copurchases, ["anchor"], max_depth),
        ["anchor"],
        "score",
    )


def _get_best_seller_candidates(
    buyers: DataFrame, products: DataFrame, buyer_count: int, max_depth: int
) -> DataFrame:
    """Return the best sellers, truncated to each buyer's depth."""
    popularity_df = products.select(
        "product", (col("count") / buyer_count).alias("score")
    )
    tiered_lists = materialize(
        _build_tiered_lists(popularity_df, [], max_depth), "best-sellers"
    )
    return _join_lists_to_depth(
        buyers.select("buyer", "depth"), tiered_lists, [], "popularity"
    )
