"""Descriptive statistics of tables, one row per ``table_name`` and ``column_name``.

Exact profiles scan each table once and compute value counts for all columns in one shuffle; every
statistic is then derived from those counts. ``estimate_profile`` shuffles only sketches, so prefer it
for profiling every load of a very large table.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    inline,
    length,
    lit,
    struct,
    try_divide,
)
from pyspark.sql.types import (
    DecimalType,
    LongType,
    NumericType,
    StringType,
    StructField,
)

from starloom.functions.numbers import finite_or_null
from starloom.functions.text import quoted
from starloom.operators.distributions import (
    continuous_quantile,
    rank_values,
    sample_stddev,
)
from starloom.operators.rows import (
    Tables,
    empty_df,
    row_counts,
    get_tables_session,
    top_k_per_group,
    union_all,
)
from starloom.operators.sketches import (
    group_by_task_bucket,
    distinct_estimate,
    build_theta_sketch,
    merge_theta_sketches,
)

PROFILE_KEY = ("table_name", "column_name")
PROFILE_SCHEMA = """
    table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint,
    min_text string, max_text string, min_value double, max_value double, mean_value double, stddev_value double,
    p25 double, p50 double, p75 double
"""
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A KLL sketch of this size has a rank error of at most 0.07% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _select_matching_columns(
    tables: Tables, predicate: Callable[[StructField], bool]
) -> dict[str, DataFrame]:
    columns_by_table = {
        name: [quoted(field.name) for field in df.schema if predicate(field)]
        for name, df in tables.items()
    }
    return {
        name: tables[name].select(*columns)
        for name, columns in columns_by_table.items()
        if columns
    }


def _cell(col_index: int, field: StructField) -> str:
    """Build a SQL struct holding a value as ``number``, as ``text``, or as both if a double could lose precision."""
    name = quoted(field.name)
    fits_double = _is_numeric(field) and not isinstance(
        field.dataType, (LongType, DecimalType)
    )
    text = "NULL" if fits_double else name
    number = name if _is_numeric(field) else "NULL"
    return f"struct({col_index} AS place, string({text}) AS text, double({number}) AS number)"


def _value_counts(tables: Tables) -> DataFrame:
    """Count rows (``weight``) per column and value. ``place`` is the column's index across all tables.

    Every column gets a null row, possibly with weight 0, so that empty tables are profiled too.
    """
    cell_dfs, num_columns = [], 0
    for df in tables.values():
        cell_exprs = (
            _cell(col_index, field)
            for col_index, field in enumerate(df.schema, num_columns)
        )
        cell_dfs.append(
            df.selectExpr(f"inline(array({', '.join(cell_exprs)}))", "1 AS weight")
        )
        num_columns += len(df.columns)
    return _aggregate_cell_counts(cell_dfs, num_columns)


def _aggregate_cell_counts(
    cell_dfs: Sequence[DataFrame], num_columns: int
) -> DataFrame:
    null_rows = (
        cell_dfs[0]
        .sparkSession.range(0, num_columns, 1, 1)
        .selectExpr("int(id)", "string(NULL)", "double(NULL)", "0")
    )
    return (
        union_all(cell_dfs)
        .union(null_rows)
        .groupBy("place", "text", "number")
        .agg(F.sum("weight").alias("weight"))
    )


def _add_column_labels(df: DataFrame, tables: Tables) -> DataFrame:
    """Replace the column index ``place`` with the table and column names."""
    names = [
        (table, column)
        for table, table_df in tables.items()
        for column in table_df.columns
    ]
    labels = (
        get(lit(list(values)), "place").alias(label)
        for label, values in zip(PROFILE_KEY, zip(*names))
    )
    return df.select(*labels, *(name for name in df.columns if name != "place"))


def _weighted_count_if(condition: str) -> Column:
    return expr(f"sum(if({condition}, weight, 0))")


def _counts() -> list[Column]:
    return [
        F.sum("weight").alias("row_count"),
        _weighted_count_if("text IS NULL AND number IS NULL").alias("null_count"),
    ]


def _range_and_mean_aggs() -> list[Column]:
    return [
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        try_divide(
            expr("sum(value * weight)"), _weighted_count_if("value IS NOT NULL")
        ).alias("mean_value"),
    ]


def _dispersion_aggs() -> list[Column]:
    quartiles = (
        continuous_quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    )
    return [sample_stddev().alias("stddev_value"), *quartiles]


def _distinct_count() -> Column:
    return expr("count_if(text IS NOT NULL OR number IS NOT NULL) AS distinct_count")


def _describe_numeric_columns(
    counts: DataFrame, numeric_tables: Tables, *extra_aggs: Column
) -> DataFrame:
    """Compute each column's counts, ``extra_aggs``, and the range, mean and dispersion of its finite values."""
    ranked = rank_values(
        counts.withColumn("value", finite_or_null("number")), ["place"]
    )
    return _add_column_labels(
        ranked.groupBy("place").agg(
            *_counts(), *extra_aggs, *_range_and_mean_aggs(), *_dispersion_aggs()
        ),
        numeric_tables,
    )


def basic_profile(tables: Tables) -> DataFrame:
    """Compute row, null and distinct counts per column, plus the range and mean of finite numeric values."""
    counts = _value_counts(tables).withColumn("value", finite_or_null("number"))
    return _add_column_labels(
        counts.groupBy("place").agg(
            *_counts(), _distinct_count(), *_range_and_mean_aggs()
        ),
        tables,
    )


def exact_profile(tables: Tables) -> DataFrame:
    """Compute the basic profile, plus dispersion for numeric columns and the string min and max for the rest."""
    profiles = [empty_df(get_tables_session(tables), PROFILE_SCHEMA)]
    if numeric_tables := _select_matching_columns(tables, _is_numeric):
        profiles.append(
            _describe_numeric_columns(
                _value_counts(numeric_tables), numeric_tables, _distinct_count()
            )
        )
    if non_numeric_tables := _select_matching_columns(
        tables, lambda field: not _is_numeric(field)
    ):
        text_range = F.min("text").alias("min_text"), F.max("text").alias("max_text")
        summary = (
            _value_counts(non_numeric_tables)
            .groupBy("place")
            .agg(*_counts(), _distinct_count(), *text_range)
        )
        profiles.append(_add_column_labels(summary, non_numeric_tables))
    return union_all(profiles, allow_missing=True)


def profile_numeric_columns(tables: Tables) -> DataFrame:
    """Compute exact statistics for numeric columns. NaN and infinite values are counted, then excluded."""
    numeric_tables = _select_matching_columns(tables, _is_numeric)
    return _describe_finite(_value_counts(numeric_tables), numeric_tables)


def profile_numeric_by_group(
    df: DataFrame, group_col: str, groups: Sequence[str]
) -> DataFrame:
    """Profile numeric columns in one pass for each of ``groups``, given as string values of ``group_col``."""
    fields = [
        field for field in df.schema if _is_numeric(field) and field.name != group_col
    ]
    group_index = (
        array_position(lit(list(groups)), col(group_col).cast("string")).cast("int") - 1
    )
    cells_sql = ", ".join(
        _cell(col_index, field) for col_index, field in enumerate(fields)
    )
    cells = df.select(
        group_index.alias("part"), expr(f"inline(array({cells_sql}))")
    ).where("part >= 0")
    indexed_cells = cells.selectExpr(
        f"part * {len(fields)} + place AS place", "text", "number", "1 AS weight"
    )
    numeric_tables = dict.fromkeys(
        groups, df.select(*(quoted(field.name) for field in fields))
    )
    return _describe_finite(
        _aggregate_cell_counts([indexed_cells], len(groups) * len(fields)),
        numeric_tables,
    )


def _describe_finite(counts: DataFrame, numeric_tables: Tables) -> DataFrame:
    non_finite_count = _weighted_count_if("number IS NOT NULL AND value IS NULL").alias(
        "non_finite_count"
    )
    return _describe_numeric_columns(
        counts,
        numeric_tables,
        non_finite_count,
        F.count("value").alias("distinct_count"),
    )


def profile_text_columns(tables: Tables) -> DataFrame:
    """Profile string columns: cardinality, range, lengths, and counts of null, empty, padded and non-ASCII values."""
    string_tables = _select_matching_columns(
        tables, lambda field: isinstance(field.dataType, StringType)
    )
    summary = (
        _value_counts(string_tables)
        .groupBy("place")
        .agg(
            *_counts(),
            _weighted_count_if("text = ''").alias("empty_count"),
            _weighted_count_if("startswith(text, ' ') OR endswith(text, ' ')").alias(
                "padded_count"
            ),
            _weighted_count_if("octet_length(text) > length(text)").alias(
                "non_ascii_count"
            ),
            F.count("text").alias("distinct_count"),
            F.min("text").alias("min_value"),
            F.max("text").alias("max_value"),
            F.min(length("text")).alias("min_length"),
            F.max(length("text")).alias("max_length"),
        )
    )
    return _add_column_labels(summary, string_tables)


def find_frequent_values(
    tables: Tables, columns: Mapping[str, Sequence[str]], k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent non-null values per column in ``{table: columns}``, with their share of all rows."""
    string_tables = {
        table: tables[table].selectExpr(
            *(f"string({quoted(name)}) AS {quoted(name)}" for name in names)
        )
        for table, names in columns.items()
    }
    counts = _value_counts(string_tables).where("text IS NOT NULL")
    top_values = _add_column_labels(
        top_k_per_group(counts, ["place"], "weight", k, ["text"], "value_rank"),
        string_tables,
    )
    return top_values.join(row_counts(string_tables), "table_name").selectExpr(
        *PROFILE_KEY,
        "value_rank",
        "text AS column_value",
        "weight AS row_count",
        "weight / row_count AS row_share",
    )


def estimate_profile(tables: Tables, identifiers: Collection[str] = ()) -> DataFrame:
    """Compute an approximate profile with the same columns as ``exact_profile``, in one scan per table.

    ``distinct_count`` is an estimate with a standard error of 0.8%, and each quartile has a rank error
    within about 0.1%. All other statistics are exact. Numeric columns listed in
    ``identifiers`` get counts only, since the mean or median of a key is meaningless.
    """
    return union_all(
        _estimate_statistics(df, identifiers).select(
            lit(name).alias("table_name"), inline("columns")
        )
        for name, df in tables.items()
    )


def profile_completeness(tables: Tables) -> DataFrame:
    """Compute each column's row count, missing count and share, and mean in one cheap scan per table.

    Null, NaN and infinite values count as missing and are excluded from the mean.
    """

    def build_stats_sql(field: StructField) -> str:
        name = quoted(field.name)
        value = _finite_sql(name) if _is_numeric(field) else name
        missing = f"count(*) - count({value})"
        return f"""struct(
            count(*) AS row_count, {missing} AS missing_count, ({missing}) / greatest(count(*), 1) AS missing_share,
            {f"avg({value})" if _is_numeric(field) else "double(NULL)"} AS mean_value)"""

    def compute_column_stats(df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(map(build_stats_sql, df.schema))
        return df.selectExpr(
            f"posexplode(array({stats_sql})) AS (place, found)"
        ).select("place", "found.*")

    return union_all(
        _add_column_labels(compute_column_stats(df), {name: df})
        for name, df in tables.items()
    )


def _finite_sql(name: str) -> str:
    return f"if(abs(double({name})) < double('inf'), double({name}), NULL)"


def _estimate_statistics(df: DataFrame, identifiers: Collection[str]) -> DataFrame:
    """Return one row with a ``columns`` array of statistics, merged from partial aggregates per task bucket."""
    column_specs = [
        (f"column_{i}", f, _is_numeric(f) and f.name not in identifiers)
        for i, f in enumerate(df.schema)
    ]
    partial_stats = group_by_task_bucket(df).agg(
        *(
            _build_partial_stats(field, is_measure).alias(stats_col)
            for stats_col, field, is_measure in column_specs
        )
    )
    return partial_stats.agg(
        array(*(_merge_partial_stats(*spec) for spec in column_specs)).alias("columns")
    )


def _build_partial_stats(field: StructField, is_measure: bool) -> Column:
    name = quoted(field.name)
    agg_exprs = ["count(*) AS rows", f"count({name}) AS filled"]
    if is_measure:
        value = _finite_sql(name)
        moments_sql = (
            f"zeroifnull(avg({value})) AS mean, zeroifnull(var_pop({value})) AS var"
        )
        agg_exprs += [
            f"min({value}) AS least",
            f"max({value}) AS greatest",
            f"struct(count({value}) AS n, {moments_sql}) AS moments",
            f"kll_sketch_agg_double({value}, {_QUANTILE_SKETCH_SIZE}) AS quantiles",
        ]
    elif not _is_numeric(field):
        agg_exprs += [f"min({name}) AS least", f"max({name}) AS greatest"]
    return struct(build_theta_sketch(name).alias("variety"), *map(expr, agg_exprs))


def _merge_partial_stats(
    stats_col: str, field: StructField, is_measure: bool
) -> Column:
    count = f"sum({stats_col}.moments.n)"
    mean = f"try_divide(sum({stats_col}.moments.n * {stats_col}.moments.mean), {count})"
    sum_squared_deviations = f"aggregate(collect_list({stats_col}.moments), 0D, (sum, m) -> sum + m.n * (m.var + pow(m.mean - {mean}, 2)))"
    sketch = f"if({count} > 0, kll_merge_agg_double({stats_col}.quantiles, {_QUANTILE_SKETCH_SIZE}), NULL)"
    text_stats = {
        "min_text": f"min({stats_col}.least)",
        "max_text": f"max({stats_col}.greatest)",
    }
    numeric_stats = {
        "min_value": f"min({stats_col}.least)",
        "max_value": f"max({stats_col}.greatest)",
        "mean_value": mean,
        "stddev_value": f"sqrt(try_divide({sum_squared_deviations}, {count} - 1))",
        **{
            label: f"kll_sketch_get_quantile_double({sketch}, {probability}D)"
            for label, probability in QUARTILES.items()
        },
    }
    return struct(
        lit(field.name).alias("column_name"),
        expr(f"zeroifnull(sum({stats_col}.rows)) AS row_count"),
        expr(f"zeroifnull(sum({stats_col}.rows - {stats_col}.filled)) AS null_count"),
        distinct_estimate(merge_theta_sketches(f"{stats_col}.variety")).alias(
            "distinct_count"
        ),
        *(
            expr(f"string({'NULL' if _is_numeric(field) else sql}) AS {label}")
            for label, sql in text_stats.items()
        ),
        *(
            expr(f"double({sql if is_measure else 'NULL'}) AS {label}")
            for label, sql in numeric_stats.items()
        ),
    )
