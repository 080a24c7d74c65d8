"""Operators on timelines: one row per key and time, with a non-null ``state`` effective from that time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from starloom.operators.joins import lookup, with_match
from starloom.operators.ordered import (
    first_after,
    last_before,
    sliced_window,
    sum_before,
)


def build_validity_periods(
    timeline: DataFrame, key: str, time_column: str, is_present: str
) -> DataFrame:
    """Convert a timeline into the versions of a type 2 slowly changing dimension.

    Consecutive rows with the same state form one period. ``is_present`` is a SQL condition on
    ``state``: a row where it is false closes the previous version without opening a new one. A null
    time sorts before all others. Returns the key, ``version_no``, ``state``, ``valid_from`` and the
    exclusive ``valid_to``.
    """
    with_previous = sliced_window(
        timeline, [key], [time_column], earlier_state=last_before("state")
    )
    transitions = with_previous.where("NOT (state <=> earlier_state)").drop(
        "earlier_state"
    )
    periods = sliced_window(
        transitions,
        [key],
        [time_column],
        valid_to=first_after(time_column),
        earlier_versions=sum_before(expr(f"int({is_present})")),
    )
    return periods.where(is_present).select(
        key,
        expr("int(earlier_versions + 1)").alias("version_no"),
        "state",
        col(time_column).alias("valid_from"),
        "valid_to",
    )


def as_of_join(
    df: DataFrame, timeline: DataFrame, key: str, as_of_column: str, time_column: str
) -> DataFrame:
    """Add to each row the latest timeline ``state`` for its key where ``time_column <= as_of_column``, or null.

    Lookup times are unioned with the timeline and forward-filled, so the cost per key grows with
    the sum of its row and state counts rather than their product.
    """
    probes = (
        with_match(df.where(isnotnull(as_of_column)), timeline, key)
        .select(key, col(as_of_column).alias(time_column))
        .distinct()
    )
    combined = timeline.select(
        key, time_column, "state", lit(False).alias("_asked")
    ).unionByName(probes.withColumn("_asked", lit(True)), allowMissingColumns=True)
    filled = sliced_window(
        combined, [key], [time_column, "_asked"], _found=last_before("state")
    )
    matches = filled.where("_asked AND _found IS NOT NULL").select(
        key, time_column, col("_found").alias("state")
    )
    return lookup(df, matches, {key: key, as_of_column: time_column}, ["state"])
