"""Cube aggregation with an exact distinct count, without shuffling every row once per grouping set."""

from collections.abc import Mapping, Sequence
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    lag,
    lit,
    row_number,
)


def cube_with_distinct(
    df: DataFrame,
    dims: Sequence[str],
    measures: Mapping[str, Column],
    distinct_col: str,
    count_alias: str,
) -> DataFrame:
    """Sum ``measures`` and count distinct non-null ``distinct_col`` values for every subset of ``dims``.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, the first being the most significant.

    ``count_distinct`` under ``cube`` would shuffle each value once per grouping set. Instead, rows are
    pre-aggregated to one per value and cell, and each value's first occurrence in each grouping set is
    flagged. Flag counts are additive, so subtotals can be partially aggregated before the shuffle.
    """
    cells = df.groupBy(distinct_col, *dims).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    flags = _first_occurrence_flags(dims, distinct_col)
    flagged_df = cells.repartition(distinct_col).withColumns(
        {f"_first_{gid}": flag for gid, flag in flags.items()}
    )
    counts = {
        f"_first_{gid}": count_if(isnotnull(distinct_col) & col(f"_first_{gid}"))
        for gid in sorted(flags)
    }
    totals = [F.sum(name).alias(name) for name in measures]
    return (
        flagged_df.groupBy(*dims)
        .agg(*totals, *(count.alias(name) for name, count in counts.items()))
        .cube(*dims)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            array(*map(F.sum, counts)).alias("_counts"),
            *totals,
        )
        .select(
            "rolled_up", *dims, *measures, expr("_counts[rolled_up]").alias(count_alias)
        )
    )


def _first_occurrence_flags(
    dims: Sequence[str], distinct_col: str
) -> dict[int, Column]:
    """Build a first-occurrence flag per grouping ID. Grouping sets that are prefixes of one ordering share a sort."""
    rotations = ([*dims[start:], *dims[:start]] for start in range(len(dims)))
    flags = {0: lit(True)}
    for ordering in chain(rotations, permutations(dims)):
        window = Window.partitionBy(distinct_col).orderBy(*ordering)
        is_first = row_number().over(window) == 1
        for prefix_len, dim in enumerate(ordering):
            flags.setdefault(
                sum(
                    1 << (len(dims) - 1 - dims.index(name))
                    for name in ordering[prefix_len:]
                ),
                is_first,
            )
            is_first = is_first | ~lag(dim).over(window).eqNullSafe(col(dim))
    return flags
