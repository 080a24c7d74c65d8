"""Basic projections, filters and aggregations shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starloom.functions.text import quoted

Tables = Mapping[str, DataFrame]


def get_tables_session(tables: Tables) -> SparkSession:
    """Return the SparkSession that the tables belong to."""
    return next(iter(tables.values())).sparkSession


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Create a one-row DataFrame with no columns, for selecting constants that must appear even for empty input."""
    return spark.range(1, numPartitions=1).select()


def project(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select ``{alias: expression}``, where each expression is a ``Column``, a column name or a SQL string."""
    return df.select(
        *(as_expression(value).alias(name) for name, value in mapping.items())
    )


def as_expression(value: Column | str) -> Column:
    """Parse a string as a SQL expression, or return a ``Column`` unchanged."""
    return expr(value) if isinstance(value, str) else value


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With ``allow_missing``, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def select_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating nulls as equal."""
    return df.select(*columns).distinct()


def split_incomplete(
    df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a value in all ``columns`` and rows with a null or NaN.

    Incomplete rows list the affected columns in ``missing_columns``. The predicate is built per column
    so that Catalyst can push it down and convert upstream outer joins to inner joins.
    """
    dtypes = dict(df.dtypes)
    checks = {
        name: f"{quoted(name)} IS NOT NULL"
        + (
            f" AND NOT isnan({quoted(name)})"
            if dtypes[name] in ("float", "double")
            else ""
        )
        for name in columns or df.columns
    }
    is_complete = " AND ".join(checks.values())
    missing_cols = concat_ws(
        ",", *(when(expr(f"NOT ({check})"), name) for name, check in checks.items())
    )
    return df.where(is_complete), df.where(f"NOT ({is_complete})").withColumn(
        "missing_columns", missing_cols
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, treating null versions as oldest.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(*df.columns)
    )


def least_per_key(
    df: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate deterministically by keeping the smallest combination of ``columns`` per key, nulls last."""
    sort_exprs = (f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    min_df = df.groupBy(*key_cols).agg(
        expr(f"min(struct({', '.join(sort_exprs)})) AS _least")
    )
    return min_df.select(*key_cols, *(f"_least.{quoted(name)}" for name in columns))


def top_k(
    df: DataFrame, measure: Column | str, k: int, tie_break: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``. Each task keeps only ``k`` rows, avoiding a full sort."""
    return df.orderBy(desc(measure), *tie_break).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: Column | str,
    k: int,
    tie_break: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``measure``, with a 1-based rank in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so no task has to collect an entire group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc(measure), *tie_break)
    )
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def row_counts(tables: Tables) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table, including empty ones. Parquet counts use footer metadata."""
    name_col = explode(lit(list(tables))).alias("table_name")
    zero_counts = single_row_df(get_tables_session(tables)).select(
        name_col, lit(0).alias("rows")
    )
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), lit(1).alias("rows"))
        for name, df in tables.items()
    )
    return (
        union_all([zero_counts, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )
