"""Run data quality rules, and report or quarantine the failures."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from starloom.functions.keys import any_null
from starloom.functions.text import quoted
from starloom.operators.joins import skew_join
from starloom.operators.rows import Tables, union_all
from starloom.quality.key_counts import KeyCounts
from starloom.quality.rules import (
    AcceptedValues,
    KeyRule,
    References,
    RowRule,
    Rule,
    UniqueKey,
)
from starloom.storage.sinks import write_tables
from starloom.storage.workspace import checkpointed, materialize

_LABEL_COLUMNS = ("check_name", "table_name", "column_names")


class FailedCheckError(RuntimeError):
    """Raised when a blocking rule fails."""


def _build_check_result(
    rule: Rule, checked_rows: Column, failed_rows: Column
) -> Column:
    label_cols = (
        lit(value).alias(name) for name, value in zip(_LABEL_COLUMNS, rule.label())
    )
    return struct(
        *label_cols,
        checked_rows.alias("checked_rows"),
        failed_rows.alias("failed_rows"),
    )


def run_checks(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one result row per rule, regardless of other failures. An empty table passes.

    Columns: ``check_name``, ``table_name``, ``column_names``, ``checked_rows``, ``failed_rows``, ``passed``.
    """
    if not rules:
        raise ValueError("there are no rules to check")
    results_by_table = defaultdict(list)
    for rule in rules:
        if isinstance(rule, RowRule):
            results_by_table[rule.table].append(
                _build_check_result(rule, F.count("*"), count_if(rule.fails()))
            )
    result_dfs = [
        tables[table].agg(array(*results).alias("outcomes"))
        for table, results in results_by_table.items()
    ]
    if key_rules := [rule for rule in rules if isinstance(rule, KeyRule)]:
        key_counts = KeyCounts(tables, key_rules)
        results = (
            _build_check_result(
                rule,
                F.sum(key_counts.checked_rows(rule)),
                F.sum(key_counts.failed_rows(rule)),
            )
            for rule in key_rules
        )
        result_dfs.append(key_counts.counts.agg(array(*results).alias("outcomes")))
    return (
        union_all(result_dfs)
        .select(inline("outcomes"))
        .fillna(0)
        .withColumn("passed", col("failed_rows") == 0)
    )


def enforce_checks(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Run the checks eagerly and return the report, or raise ``FailedCheckError`` if a blocking check fails."""
    report = checkpointed(run_checks(tables, rules))
    blocking_labels = {rule.label() for rule in rules if rule.blocking}
    failures = (
        report.where("NOT passed").select(*_LABEL_COLUMNS, "failed_rows").collect()
    )
    error_messages = [
        f"{check} of {table}.{columns}: {count} rows"
        for check, table, columns, count in failures
        if (check, table, columns) in blocking_labels
    ]
    if error_messages:
        raise FailedCheckError("; ".join(error_messages))
    return report


def find_orphan_values(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return each orphaned foreign key (``missing_value``) and its row count for the ``References`` rules."""
    reference_rules = [rule for rule in rules if isinstance(rule, References)]
    key_counts = KeyCounts(tables, reference_rules)
    orphan_structs = (
        struct(
            lit(rule.table).alias("table_name"),
            lit(",".join(rule.columns)).alias("column_name"),
            key_counts.shown(rule).alias("missing_value"),
            key_counts.failed_rows(rule).alias("row_count"),
        )
        for rule in reference_rules
    )
    return (
        key_counts.counts.where(key_counts.listings() == 0)
        .select(inline(array(*orphan_structs)))
        .where("row_count > 0")
    )


def find_duplicate_keys(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return each duplicated ``key_value`` for the ``UniqueKey`` rules, ignoring keys that contain a null.

    A ``version_count`` of 1 means the rows are exact duplicates. Full rows are compared only when
    their key hash is duplicated, which is rare in clean data.
    """
    keys = [rule.key() for rule in rules if isinstance(rule, UniqueKey)]
    keyed_dfs = (
        tables[table]
        .where(~any_null(columns))
        .select(
            struct(
                lit(index).alias("rule"),
                lit(table).alias("table_name"),
                _key_parts(columns),
            ).alias("key"),
            xxhash64(lit(index), *map(quoted, columns)).alias("hash"),
            struct("*").alias(f"row_{index}"),
        )
        for index, (table, columns) in enumerate(keys)
    )
    df = union_all(keyed_dfs, allow_missing=True)
    duplicate_hashes = materialize(
        df.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes"
    )
    return (
        skew_join(df, duplicate_hashes, "hash", "left_semi")
        .groupBy(*df.columns)
        .count()
        .groupBy("key")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .where("row_count > 1")
        .select(
            "key.table_name",
            array_join("key.parts", "|").alias("key_value"),
            "row_count",
            "version_count",
        )
    )


def _key_parts(columns: Sequence[str]) -> Column:
    return array(*(expr(f"string({quoted(name)})") for name in columns)).alias("parts")


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing the affected columns in ``null_columns``."""
    null_columns = concat_ws(",", *(when(isnull(name), name) for name in columns))
    return df.where(any_null(columns)).withColumn("null_columns", null_columns)


def find_unaccepted_values(
    df: DataFrame, rule: AcceptedValues, time_col: str
) -> DataFrame:
    """Return each value that fails the rule, with its row count, row share, ``first_seen`` and ``last_seen``."""
    total_rows = df.select(F.count("*")).scalar()
    grouped = df.where(rule.fails()).groupBy(*rule.columns)
    stats = grouped.agg(
        F.count("*").alias("row_count"),
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
    )
    row_share = (col("row_count") / total_rows).alias("row_share")
    return stats.select(
        *rule.columns, "row_count", row_share, "first_seen", "last_seen"
    )


def add_failed_checks(tables: Tables, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Return ``table`` with a ``failed_checks`` column naming the rules that each row fails."""
    flags = {
        f"_fails_{index}": rule
        for index, rule in enumerate(rules)
        if rule.table == table
    }
    df = tables[table].withColumns(
        {
            flag: rule.fails()
            for flag, rule in flags.items()
            if isinstance(rule, RowRule)
        }
    )
    if key_flags := {
        flag: rule for flag, rule in flags.items() if isinstance(rule, KeyRule)
    }:
        df = _flag_failing_keys(
            df, KeyCounts(tables, list(key_flags.values())), key_flags
        )
    failed_checks = concat_ws(
        ",", *(when(col(flag), rule.name) for flag, rule in flags.items())
    )
    return df.select(*tables[table].columns, failed_checks.alias("failed_checks"))


def _flag_failing_keys(
    df: DataFrame, key_counts: KeyCounts, flags: Mapping[str, KeyRule]
) -> DataFrame:
    """Add a failure flag per rule. Rows are joined only to the failing keys, which are few in clean data."""
    flag_cols = (
        (key_counts.failed_rows(rule) > 0).alias(flag) for flag, rule in flags.items()
    )
    flagged_keys = key_counts.counts.select(*key_counts.parts, *flag_cols)
    failing_keys = materialize(flagged_keys.where(" OR ".join(flags)), "failing-keys")
    for flag, rule in flags.items():
        keyed_df = df.selectExpr(
            "*", *key_counts.spelled(rule.listed_in(), rule.columns)
        )
        rule_failures = failing_keys.where(flag).select(*key_counts.parts, flag)
        df = skew_join(
            keyed_df, rule_failures, key_counts.parts, "left", nulls_match=True
        ).drop(*key_counts.parts)
    return df


def quarantine_rows(
    tables: Tables, table: str, rules: Sequence[Rule], root: str
) -> dict[str, DataFrame]:
    """Write valid rows to ``<root>/clean`` and invalid rows, with ``failed_checks``, to ``<root>/quarantine``."""
    checked_df = add_failed_checks(tables, table, rules)
    outputs = {
        "clean": checked_df.where("failed_checks = ''").drop("failed_checks"),
        "quarantine": checked_df.where("failed_checks <> ''"),
    }
    return write_tables(outputs, root)
