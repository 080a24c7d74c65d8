"""Predict categories for uncategorized products, which are otherwise excluded from category reports."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from starloom.functions.numbers import finite_or_null, log_scale
from starloom.learning.features import feature_vector, standardize_features
from starloom.operators.joins import skew_join
from starloom.storage.workspace import checkpointed

_ATTRIBUTES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)
# Number of products at which a seller's category distribution has the same weight as the catalog prior.
_SMOOTHING_PRODUCTS = 1.0


def predict_categories(
    products: DataFrame, order_items: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Return ``predicted_category`` for products that have no ``known_category`` or match ``held_out``.

    Gaussian naive Bayes is trained on text lengths, photo count and price. Its class probabilities are
    then reweighted by the seller's category distribution. Products matching the ``held_out``
    condition are excluded from training, so they can be used to measure accuracy.
    """
    is_training = isnotnull("known_category") & ~(
        lit(False) if held_out is None else held_out
    )
    catalog = checkpointed(
        _build_product_features(products, order_items).withColumn(
            "is_training", is_training
        )
    )
    if catalog.where("is_training").isEmpty():
        return catalog.selectExpr(
            "product_id", "known_category", "string(NULL) AS predicted_category"
        )

    name_length_col, *skewed_cols = _ATTRIBUTES
    features = standardize_features(
        catalog, [col(name_length_col), *map(log_scale, skewed_cols), col("log_price")]
    )
    features_df = catalog.select("*", feature_vector(*features))
    indexer = StringIndexer(
        inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(features_df.where("is_training"))
    train_df = indexer_model.transform(features_df.where("is_training"))
    model = NaiveBayes(modelType="gaussian").fit(train_df)

    predictions = model.transform(features_df.where("NOT is_training"))
    best_labels = _select_best_labels(
        predictions,
        _compute_seller_category_weights(train_df, model.pi.toArray().tolist()),
    )
    return best_labels.withColumn(
        "predicted_category", get(lit(indexer_model.labels), "label")
    ).drop("label")


def _build_product_features(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return one row per product with its minimum category, attributes, one ``seller`` and mean ``log_price``."""
    attribute_means = (avg(name).alias(name) for name in _ATTRIBUTES)
    by_product = products.where("product_id IS NOT NULL").groupBy("product_id")
    # Hash the seller ID, because min() on a string column would force a sort-based aggregate.
    seller_hash = F.min(when(isnotnull("seller_id"), xxhash64("seller_id"))).alias(
        "seller"
    )
    sales_features = order_items.groupBy("product_id").agg(
        seller_hash, avg(log(finite_or_null("price"))).alias("log_price")
    )
    product_attributes = by_product.agg(
        F.min("product_category_name").alias("known_category"), *attribute_means
    )
    return product_attributes.join(sales_features, "product_id", "left")


def _compute_seller_category_weights(
    train_df: DataFrame, log_priors: list[float]
) -> DataFrame:
    """Compute a ``weight`` above 1 for each observed ``seller`` and ``label`` pair, higher for rarer categories."""
    category_counts = train_df.groupBy(
        "seller", col("label").cast("int").alias("label")
    ).count()
    category_prior = exp(get(lit(log_priors), "label"))
    return category_counts.withColumn(
        "weight", 1 + col("count") / (_SMOOTHING_PRODUCTS * category_prior)
    )


def _select_best_labels(predictions: DataFrame, seller_weights: DataFrame) -> DataFrame:
    """Select the ``label`` with the highest weighted probability for each product.

    Categories that the seller doesn't offer all have weight 1, so only the most probable of those can be selected.
    """

    def build_candidate(label: Column, weight: Column) -> Column:
        return struct(
            (get("chances", label) * weight).alias("score"), label.alias("label")
        )

    weighted_df = skew_join(
        predictions.withColumn("chances", vector_to_array("probability")),
        seller_weights,
        "seller",
        "left",
    )
    seller_candidate = build_candidate(col("label"), col("weight"))
    model_candidate = build_candidate(col("prediction").cast("int"), lit(1.0))
    best_label = F.max(greatest(seller_candidate, model_candidate))["label"]
    return weighted_df.groupBy("product_id", "known_category").agg(
        best_label.alias("label")
    )
