"""Broadcast join hints based on measured table size and available memory.

The session's auto-broadcast threshold is a general-purpose default. A catalogue joined to a large order lines
table is worth broadcasting well above that threshold, because it avoids another shuffle of all the lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starloom.functions.text import quoted

# Hash table overhead per row in bytes, excluding column values.
_ROW_OVERHEAD = 80
_HEAP_FRACTION = 1 / 8
_THRESHOLD_MULTIPLE = 64
_UNITS = "bkmgtp"


def fits_broadcast(df: DataFrame, key: str) -> bool:
    """Check whether ``df``, hashed by ``key``, fits in ``broadcast_limit``. Scans ``df``, so pass a stored table."""
    limit = broadcast_limit(df.sparkSession)
    if limit <= 0:
        return False
    dtypes = dict(df.dtypes)
    string_cols = (
        quoted(name) for name in (key, *df.columns) if dtypes[name] == "string"
    )
    row_size = " + ".join(
        [
            str(_ROW_OVERHEAD + 8 * len(dtypes)),
            *(f"zeroifnull(octet_length({name}))" for name in string_cols),
        ]
    )
    return df.selectExpr(f"zeroifnull(sum({row_size}))").first()[0] <= limit


def broadcast_if_fits(df: DataFrame, key: str) -> DataFrame:
    """Add a broadcast hint for a join on ``key`` if ``df`` fits the limit; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df, key) else df


def broadcast_limit(spark: SparkSession) -> float:
    """Return the maximum broadcast size in bytes.

    The limit is one eighth of the smallest heap, capped at ``spark.driver.maxResultSize`` and at 64 times
    the auto-broadcast threshold, so a threshold of -1 disables broadcasting.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    roles = (
        ["driver"] if sc.master.partition("[")[0] == "local" else ["driver", "executor"]
    )
    limits = [
        _parse_bytes(conf.get(f"spark.{role}.memory", "1g"), "m") * _HEAP_FRACTION
        for role in roles
    ]
    if max_result_size := _parse_bytes(conf.get("spark.driver.maxResultSize", "1g")):
        limits.append(max_result_size)
    return min(
        *limits,
        _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
        * _THRESHOLD_MULTIPLE,
    )


def _parse_bytes(size: str, default_unit: str = "b") -> int:
    """Parse a size string such as ``10MB`` into bytes."""
    size = size.strip().lower()
    number = size.rstrip(_UNITS + "i")
    return int(number) * 1024 ** _UNITS.index(
        (size.removeprefix(number) or default_unit)[0]
    )
