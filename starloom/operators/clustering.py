"""MLlib k-means clustering, with cluster assignment exposed as a plain column expression."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, array_position, lit

from starloom.functions.numbers import linear_score

log = logging.getLogger(__name__)


def fit_kmeans(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    seed: int = 1,
    tolerance: float = 0.01,
    max_iter: int = 300,
) -> Column:
    """Fit up to ``k`` clusters on all rows and return a cluster index expression. Features must be non-null.

    Stops when no centre moves further than ``tolerance``, or with a warning after ``max_iter`` iterations.
    """
    if df.isEmpty():
        return lit(0)
    features_df = df.select(array_to_vector(array(*features)).alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, tol=tolerance, maxIter=max_iter, solver="row").fit(
        features_df
    )
    if model.summary.numIter == max_iter:
        log.warning("k-means had not settled after %d steps", max_iter)
    # The nearest centre c maximizes x . c - |c|^2 / 2.
    centres = sorted(model.clusterCenters(), key=tuple)
    scores = array(
        *(linear_score(features, centre, -centre @ centre / 2) for centre in centres)
    )
    return (array_position(scores, array_max(scores)) - 1).cast("int")
