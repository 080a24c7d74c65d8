"""Refresh validation: source checks before anything is written, and model checks after the write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and

from starloom.operators.dimensions import DimensionSpec, dimension_members
from starloom.operators.rows import Tables
from starloom.plans.dimensions import BUSINESS_KEYS, DIMENSION_KEYS
from starloom.plans.facts import FACT_KEYS, get_fact_linked_specs
from starloom.quality.checks import enforce_checks
from starloom.quality.rules import PrimaryKey, References, Rule
from starloom.sources.parquet import key_by_table_name


def build_model_rules(dimension_specs: Sequence[DimensionSpec] = ()) -> list[Rule]:
    """Build the integrity rules that apply to every model, including rules for ``dimension_specs``.

    Surrogate key and foreign key violations are blocking, because they indicate a defect in the model
    and would corrupt joins. Duplicate business keys come from the sources and are only reported.
    """
    surrogate_keys = DIMENSION_KEYS | {spec.name: spec.key for spec in dimension_specs}
    fact_keys = {
        *FACT_KEYS,
        *(spec.key for spec in get_fact_linked_specs(dimension_specs)),
    }
    foreign_keys = {
        table: key for table, key in surrogate_keys.items() if key in fact_keys
    }
    return [
        *(
            PrimaryKey(table, [key], name="surrogate_key", blocking=True)
            for table, key in surrogate_keys.items()
        ),
        *(
            References("fact_sales", [key], parent=table, blocking=True)
            for table, key in foreign_keys.items()
        ),
        *(
            PrimaryKey(table, [key], name="business_key")
            for table, key in BUSINESS_KEYS.items()
        ),
    ]


def validate_settings(
    sources: Tables, rules: Sequence[Rule], dimension_specs: Sequence[DimensionSpec]
) -> None:
    """Reject duplicate dimension names and references to unknown tables or columns, without reading any rows."""
    model_tables = {*DIMENSION_KEYS, "fact_sales"}
    for spec in dimension_specs:
        if spec.name in model_tables or spec.source not in sources:
            raise ValueError(
                f"dimension {spec.name} needs an unused name and one of the sources {tuple(sources)}"
            )
        # Spark analyzes the attribute expressions eagerly, so invalid ones fail here.
        dimension_members(sources[spec.source], spec)
        model_tables.add(spec.name)
    columns_by_table = {
        name: set(df.columns) for name, df in key_by_table_name(sources).items()
    }
    for rule in rules:
        for table, columns in rule.reads():
            if table not in model_tables and not columns_by_table.get(
                table, set()
            ).issuperset(columns):
                raise ValueError(
                    f"rule {rule.name} reads {table}.{','.join(columns)}, which doesn't exist"
                )


def enforce_source_rules(sources: Tables, rules: Sequence[Rule]) -> None:
    """Enforce the blocking rules that read only sources, so that bad input cannot overwrite a valid model."""
    tables = key_by_table_name(sources)
    if blocking_rules := [
        rule
        for rule in rules
        if rule.blocking and all(ref.table in tables for ref in rule.reads())
    ]:
        enforce_checks(tables, blocking_rules)


def validate_model(
    model: Tables,
    sources: Tables,
    rules: Sequence[Rule] = (),
    dimension_specs: Sequence[DimensionSpec] = (),
) -> DataFrame:
    """Enforce the built-in model rules and ``rules``, and return the combined report."""
    return enforce_checks(
        {**key_by_table_name(sources), **model},
        [*build_model_rules(dimension_specs), *rules],
    )


def summarize_checks(report: DataFrame) -> DataFrame:
    """Aggregate results by check name and table. A row that fails on several columns counts once per column."""
    return report.groupBy("check_name", "table_name").agg(
        F.max("checked_rows").alias("checked_rows"),
        F.sum("failed_rows").alias("failed_rows"),
        bool_and("passed").alias("passed"),
    )
