"""Feature engineering helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, lit, stddev_pop, struct, zeroifnull


def feature_vector(*features: Column) -> Column:
    """Assemble columns into an MLlib ``features`` vector, replacing nulls with 0."""
    values = (zeroifnull(feature.cast("double")) for feature in features)
    return array_to_vector(array(*values)).alias("features")


def standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``. Nulls and constant features become 0."""
    moments = df.select(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        zeroifnull((feature - mean) / stddev) if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
