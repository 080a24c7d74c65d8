"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from starloom.functions.text import quoted

# 2^14 hashes per sketch: exact up to that many distinct values, with a standard error of 0.8% beyond.
_SKETCH_LG_NOM_ENTRIES = 14
_TASKS_PER_MERGE = 1000


def group_by_task_bucket(df: DataFrame) -> GroupedData:
    """Group partitions for the first stage of a two-stage merge, so no single task merges every sketch of a scan."""
    return df.withColumn(
        "_task_group", floor(spark_partition_id() / _TASKS_PER_MERGE)
    ).groupBy("_task_group")


def build_theta_sketch(column: Column | str) -> Column:
    """Aggregate non-null values into a theta sketch. Row order and duplicates don't affect the result."""
    return theta_sketch_agg(
        when(isnotnull(column), xxhash64(column)), _SKETCH_LG_NOM_ENTRIES
    )


def merge_theta_sketches(sketch: Column | str) -> Column:
    """Aggregate theta sketches into their union."""
    return theta_union_agg(sketch, _SKETCH_LG_NOM_ENTRIES)


def distinct_estimate(sketch: Column | str) -> Column:
    """Return the approximate distinct count from a theta sketch."""
    return theta_sketch_estimate(sketch)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find non-null values that occur in at least ``share`` of the rows, in one scan and without shuffling by key.

    Returns ``column_name``, ``key_value`` as a string and ``row_estimate``, which is off by at most
    ``error`` times the row count. No value with a frequency below ``share - error`` is returned.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    # Upper bound on the number of values that can exceed the threshold, including null.
    top_k = math.ceil(1 / (share - error)) + 1
    # A frequent-items sketch that tracks m values has an error below 3.5 / m of the row count.
    max_items_tracked = max(top_k, math.ceil(7 / error))
    partial_sketches = (
        expr(
            f"approx_top_k_accumulate(string({quoted(name)}), {max_items_tracked}) AS sketch_{i}"
        )
        for i, name in enumerate(columns)
    )
    merged_estimates = (
        struct(
            lit(name).alias("column_name"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch_{i}, {max_items_tracked}), {top_k})"
            ).alias("found"),
        )
        for i, name in enumerate(columns)
    )
    return (
        group_by_task_bucket(df)
        .agg(count("*").alias("total"), *partial_sketches)
        # Group by a constant to handle empty input, because Spark cannot combine zero sketches.
        .groupBy(lit("all"))
        .agg(F.sum("total").alias("total"), array(*merged_estimates).alias("sketches"))
        .selectExpr("total", "inline(sketches)")
        .selectExpr("total", "column_name", "inline(found)")
        .where(isnotnull("item") & (col("count") >= col("total") * (share - error / 2)))
        .selectExpr("column_name", "item AS key_value", "count AS row_estimate")
    )
