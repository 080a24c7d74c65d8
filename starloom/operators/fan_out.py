"""Salted join for many-to-many keys.

Adaptive query execution (AQE) detects skew by input size. Two thousand orders and two thousand addresses for
one person take only a few kilobytes, but would produce four million rows in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from starloom.functions.text import quoted
from starloom.operators.broadcasts import broadcast_if_fits
from starloom.operators.joins import lookup, skew_join
from starloom.storage.workspace import materialize


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int = 8,
    small_right: bool = False,
) -> DataFrame:
    """Run a salted ``inner`` or ``left`` join, limiting each shuffled row to about ``rows_per_salt`` matches.

    A hot key's right rows are distributed over as many salts as needed, and its left rows are replicated to
    each salt. The salt is a hash of all columns, so add a row number if there may be many exact duplicates.
    ``right`` is read twice. With ``small_right``, a right side without hot keys is also measured, and
    broadcast if it fits.
    """
    hot_keys = (
        right.groupBy(key)
        .count()
        .where(isnotnull(key) & (col("count") > rows_per_salt))
    )
    salts = materialize(
        hot_keys.select(key, ceil(col("count") / rows_per_salt).alias("_salts")),
        "crowded-keys",
    )
    if salts.isEmpty():
        return skew_join(
            left, broadcast_if_fits(right, key) if small_right else right, key, how
        )
    num_salts = coalesce("_salts", lit(1))
    salt = pmod(F.hash(*map(quoted, right.columns)), num_salts)
    salted_right = lookup(right, salts, key, ["_salts"]).withColumn("_salt", salt)
    salted_left = lookup(left, salts, key, ["_salts"]).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    joined = skew_join(
        salted_left,
        salted_right.drop("_salts").withColumn("_matched", lit(True)),
        [key, "_salt"],
        how,
    )
    # Drop unmatched replicas: a salt may have no right rows, but a hot key always matches under another salt.
    return joined.where("_matched OR _salts IS NULL").drop(
        "_salts", "_salt", "_matched"
    )
