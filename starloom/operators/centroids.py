"""Per-key centroids and geometric medians of coordinate samples."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, isnotnull

from starloom.functions.numbers import is_finite
from starloom.operators.joins import skew_join
from starloom.shipping import register_module_by_value

register_module_by_value(__name__)

# Width of a grid cell relative to its distance from the mean. Adds at most 0.72% to the total distance.
_CELL_WIDTH = 0.01
# Samples closer to the mean than this, in degrees, share the innermost ring.
_INNERMOST_RING = 1e-12
# Convergence threshold on the mean gradient. This and the smoothing factor each add a relative error
# of at most twice their value to the total distance.
_GRADIENT_TOLERANCE = 5e-4
_SMOOTHING = 2e-4


def centroids(
    samples: DataFrame,
    key: Column | str,
    latitude: Column | str,
    longitude: Column | str,
) -> DataFrame:
    """Compute ``sample_count`` and the mean ``latitude`` and ``longitude`` per key, including the null key.

    Duplicates and outliers are included. Nulls are ignored separately for each coordinate.
    """
    return samples.groupBy(key).agg(
        count("*").alias("sample_count"),
        avg(latitude).alias("latitude"),
        avg(longitude).alias("longitude"),
    )


def geometric_medians(
    samples: DataFrame, key: str, latitude: str, longitude: str
) -> DataFrame:
    """Approximate the geometric median of the finite samples for each non-null key.

    The total distance to the samples is within 1% of the minimum, treating coordinates as planar.
    Samples are first aggregated into a log-polar grid around their mean (a coreset, after Har-Peled
    and Mazumdar, STOC 2004). The grid has a fixed number of cells, so the solver's input doesn't
    grow with a key's sample count.
    Returns the key, ``sample_count``, ``latitude`` and ``longitude``.
    """
    points = samples.where(
        isnotnull(key) & is_finite(latitude) & is_finite(longitude)
    ).select(
        col(key).alias("key"),
        col(latitude).cast("double").alias("y"),
        col(longitude).cast("double").alias("x"),
    )
    ring = expr(
        f"floor(ln(greatest(hypot(y - latitude, x - longitude), {_INNERMOST_RING})) / {_CELL_WIDTH}D)"
    )
    sector = expr(f"floor(atan2(y - latitude, x - longitude) / {_CELL_WIDTH}D)")
    cells = (
        skew_join(points, centroids(points, "key", "y", "x"), "key")
        .groupBy("key", ring, sector)
        .agg(count("*").alias("weight"), avg("y").alias("y"), avg("x").alias("x"))
        .select("key", "weight", "y", "x")
    )
    schema = f"key {dict(cells.dtypes)['key']}, sample_count bigint, latitude double, longitude double"
    medians = (
        cells.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(_solve_sorted, schema)
    )
    return medians.withColumnRenamed("key", key)


def _solve_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute medians from key-sorted batches, buffering each batch's last key as it may continue in the next."""
    pending = []
    for batch in batches:
        is_last_key = batch["key"] == batch["key"].iloc[-1]
        if not is_last_key.all():
            yield _weiszfeld(pd.concat([*pending, batch[~is_last_key]]))
            pending = []
        pending.append(batch[is_last_key])
    if pending:
        yield _weiszfeld(pd.concat(pending))


def _weiszfeld(cells: pd.DataFrame) -> pd.DataFrame:
    """Run Weiszfeld's algorithm on weighted cells, vectorized across keys, with points as complex numbers.

    A key is removed from the iteration once its mean gradient is within tolerance.
    """
    key_idx, keys = pd.factorize(cells["key"])
    weights = cells["weight"].to_numpy(float)
    points = cells["x"].to_numpy() + 1j * cells["y"].to_numpy()

    def sum_by_key(values: np.ndarray) -> np.ndarray:
        return np.bincount(key_idx, values.real, len(keys)) + 1j * np.bincount(
            key_idx, values.imag, len(keys)
        )

    total_weight = sum_by_key(weights).real
    means = sum_by_key(weights * points) / total_weight
    points = points - means[key_idx]
    smoothing = np.maximum(
        _SMOOTHING * sum_by_key(weights * abs(points)).real / total_weight,
        _INNERMOST_RING,
    )
    medians = np.zeros(len(keys), complex)
    while len(key_idx):
        offsets = points - medians[key_idx]
        inv_dist_weights = weights / np.hypot(abs(offsets), smoothing[key_idx])
        neg_gradient = sum_by_key(inv_dist_weights * offsets)
        active_keys = abs(neg_gradient) > _GRADIENT_TOLERANCE * total_weight
        medians[active_keys] += (
            neg_gradient[active_keys] / sum_by_key(inv_dist_weights).real[active_keys]
        )
        active_cells = active_keys[key_idx]
        key_idx, weights, points = (
            key_idx[active_cells],
            weights[active_cells],
            points[active_cells],
        )
    medians += means
    return pd.DataFrame(
        {
            "key": keys,
            "sample_count": total_weight.astype("int64"),
            "latitude": medians.imag,
            "longitude": medians.real,
        }
    )
