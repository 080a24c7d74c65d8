"""Exact quantiles and distribution distances, without collecting an entire group in one task.

Spark's ``percentile`` keeps all of a group's values in one aggregation buffer. These operators
compute value counts first, then rank them using range-partitioned running sums.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, try_divide

from starloom.operators.ordered import group_sum, sliced_window, sum_before


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each distinct non-null ``value`` per group, with its row count as ``weight``."""
    non_null_df = df.where(isnotnull(value_col))
    return non_null_df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        count("*").alias("weight")
    )


def rank_values(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Extend value counts with ``below`` (rows with a smaller value) and the group's ``total`` and ``mean``.

    Rows with a null value are kept but excluded from the statistics. Group the result again and
    aggregate it with the functions in this module.
    """
    weight = expr("if(value IS NULL, 0, weight)")
    ranked_df = sliced_window(
        counts,
        group_cols,
        ["value"],
        below=sum_before(weight),
        total=group_sum(weight),
        mean=group_sum(expr("double(value) * weight")),
    )
    return ranked_df.withColumn("mean", try_divide("mean", "total"))


def _value_at(position: str) -> str:
    return f"max(if({position} >= below AND {position} < below + weight, value, NULL))"


def _as_ratio(share: float) -> tuple[int, int]:
    """Convert ``share`` to an integer ratio so that floating-point error can't shift a rank such as ``0.7 * 10``."""
    return Fraction(share).limit_denominator(100_000).as_integer_ratio()


def discrete_quantile(share: float) -> Column:
    """Return the value at 1-based position ``ceil(share * n)`` in ascending order."""
    numer, denom = _as_ratio(share)
    return expr(_value_at(f"greatest({numer} * total - 1, 0) DIV {denom}"))


def continuous_quantile(share: float) -> Column:
    """Return the value at 0-based position ``share * (n - 1)``, using linear interpolation."""
    numer, denom = _as_ratio(share)
    scaled_pos = f"{numer} * (total - 1)"
    lower = _value_at(f"{scaled_pos} DIV {denom}")
    upper = _value_at(f"({scaled_pos} + {denom - 1}) DIV {denom}")
    return expr(
        f"{lower} + ({upper} - {lower}) * (max({scaled_pos} % {denom}) / {denom})"
    )


def sample_stddev() -> Column:
    """Return the sample standard deviation, or null for a single row."""
    return expr("sqrt(try_divide(sum(weight * pow(value - mean, 2)), max(total) - 1))")


def ks_distance(
    df: DataFrame, group_cols: Sequence[str], value_col: str, is_new: Column
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic for each group with both old and new rows.

    The statistic is the maximum absolute difference between the two empirical CDFs.
    Returns the group columns, ``old_count``, ``new_count`` and ``ks_distance``.
    """
    counts = df.groupBy(*group_cols, value_col).agg(
        count_if(~is_new).alias("old"), count_if(is_new).alias("new")
    )
    cumulative_counts = sliced_window(
        counts,
        group_cols,
        [value_col],
        old_below=sum_before("old"),
        new_below=sum_before("new"),
        old_count=group_sum("old"),
        new_count=group_sum("new"),
    )
    cdf_diff = expr(
        "abs((old_below + old) / old_count - (new_below + new) / new_count)"
    )
    return (
        cumulative_counts.where("old_count > 0 AND new_count > 0")
        .groupBy(*group_cols, "old_count", "new_count")
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )
