"""Running sums and lag/lead values over groups of any size.

A regular window sends each group, or the whole table if ungrouped, to a single task. Here, rows are
range-partitioned into slices of roughly equal size and windows are evaluated per slice. Only groups at a
slice boundary can span slices, so the carry-over state is at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starloom.operators.joins import skew_join
from starloom.storage.workspace import checkpointed


@dataclass(frozen=True)
class SlicedFunction:
    """A window function that gives the same result when slice summaries replace the underlying rows."""

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column | str) -> SlicedFunction:
    """Sum ``value`` over the preceding rows in the group, returning 0 for the first row."""
    return SlicedFunction(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_frame(window)),
        summarize=lambda order: F.sum(value),
        combine=lambda local, carryover: zeroifnull(local) + zeroifnull(carryover),
    )


def group_sum(value: Column | str) -> SlicedFunction:
    """Sum ``value`` over the entire group."""
    return SlicedFunction(
        value,
        over=lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        summarize=lambda order: F.sum(value),
        combine=lambda local, carryover: coalesce(carryover, local),
    )


def last_before(value: str) -> SlicedFunction:
    """Get the last non-null value from the preceding rows in the group."""
    return SlicedFunction(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda order: max_by(value, when(isnotnull(value), order)),
        combine=coalesce,
    )


def first_after(value: str) -> SlicedFunction:
    """Get the value from the next row in the group. ``value`` may be null only in a group's first row."""
    return SlicedFunction(
        value,
        over=lambda column, window: lead(column).over(window),
        summarize=lambda order: min_by(value, order),
        combine=coalesce,
    )


def sliced_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **functions: SlicedFunction,
) -> DataFrame:
    """Add one column per window function, evaluated over each ``group`` in ascending ``order`` with nulls first.

    An empty ``group`` treats all rows as one group. Ties go to the same slice, so pre-aggregate equal values.
    """
    # Checkpoint because range boundaries are sampled and can differ between evaluations.
    sliced_df = checkpointed(
        rows.repartitionByRange(*group, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    window = Window.partitionBy("_slice", *group).orderBy(*order)
    # Use one task per slice: hash partitioning would give some tasks several slices and others none.
    num_partitions = max(
        sliced_df.rdd.getNumPartitions(),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    windowed_df = sliced_df.repartitionById(num_partitions, "_slice").withColumns(
        {
            name: function.over(function.value, window)
            for name, function in functions.items()
        }
    )
    # Safe to broadcast: at most two rows per slice, regardless of data size.
    carryover_df = broadcast(
        _compute_slice_carryover(sliced_df, group, order, functions)
    )
    combined_df = skew_join(
        windowed_df, carryover_df, ["_slice", *group], "left", nulls_match=True
    ).withColumns(
        {
            name: function.combine(col(name), col(f"_carried_{name}"))
            for name, function in functions.items()
        }
    )
    return combined_df.select(*rows.columns, *functions)


def _compute_slice_carryover(
    sliced_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    functions: dict[str, SlicedFunction],
) -> DataFrame:
    """Evaluate the functions over per-slice summaries for groups that span multiple slices."""
    carryover_funcs = {
        f"_carried_{name}": function for name, function in functions.items()
    }
    summaries = sliced_df.groupBy("_slice", *group).agg(
        *(
            function.summarize(struct(*order)).alias(name)
            for name, function in carryover_funcs.items()
        )
    )
    window = Window.partitionBy(*group).orderBy("_slice")
    columns = {
        name: function.over(name, window) for name, function in carryover_funcs.items()
    }
    return summaries.withColumns(
        {**columns, "_slices": count("*").over(_unbounded_frame(window))}
    ).where("_slices > 1")
