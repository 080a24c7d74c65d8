"""Incremental updates between full refreshes: apply change logs to the sources, dimensions and stored fact."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnotnull, isnull, lit

from starloom.operators.dimensions import DimensionSpec, new_members
from starloom.operators.joins import without_match
from starloom.operators.key_filter import KeyFilter
from starloom.operators.rows import (
    Tables,
    latest_per_key,
    project,
    get_tables_session,
    union_all,
)
from starloom.plans.dimensions import (
    BUSINESS_KEYS,
    CUSTOMER,
    DIMENSION_KEYS,
    PRODUCT,
    SELLER,
    add_english_category,
    dim_date,
    dim_geolocation,
    add_geo_key,
)
from starloom.plans.facts import fact_sales
from starloom.plans.refresh import StepListener, read_model
from starloom.quality.profile_store import new_run_id
from starloom.sources.schemas import CHANGE_LOGS, CHANGE_ORDER
from starloom.storage.releases import Releases
from starloom.storage.sinks import run_concurrently, write_table, write_tables
from starloom.storage.workspace import materialize, materialize_all

# Columns that identify a member of each dimension, mapped to a common schema.
_MEMBER_COLUMNS = {
    "dim_customer": {
        "business_id": "customer_unique_id",
        "city": "customer_city",
        "state": "customer_state",
        "zip_prefix": "zip_prefix",
    },
    "dim_seller": {
        "business_id": "seller_id",
        "city": "seller_city",
        "state": "seller_state",
        "zip_prefix": "zip_prefix",
    },
    "dim_product": {"business_id": "product_id", "category": "category"},
    "dim_geolocation": {"zip_prefix": "zip_prefix"},
    "dim_date": {"purchase_date": "purchase_date"},
}


def apply_change_logs(sources: Tables, change_logs: Tables) -> dict[str, DataFrame]:
    """Apply ``{source: change log}``: a key's latest change replaces its rows with one row, or deletes them.

    Changed rows are materialized once, so reading an updated source requires no shuffle.
    """
    tasks = (
        partial(_apply_change_log, sources[name], changes, CHANGE_LOGS[name][1])
        for name, changes in change_logs.items()
    )
    return {
        **sources,
        **dict(zip(change_logs, run_concurrently(get_tables_session(sources), *tasks))),
    }


def _apply_change_log(
    rows: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    change_filter = KeyFilter(changes, key)
    latest = latest_per_key(changes, key, CHANGE_ORDER)
    upserts = (
        latest.where("NOT is_deleted") if "is_deleted" in changes.columns else latest
    )
    replacements = without_match(change_filter.candidates(rows), changes, key).union(
        upserts.select(*rows.columns)
    )
    return change_filter.ruled_out(rows).union(
        materialize(replacements, "changed-rows")
    )


def diff_dimensions(previous: Tables, current: Tables) -> DataFrame:
    """Return the members ``added`` or ``removed`` between two sets of dimensions, using a single shuffle."""
    combined = union_all(
        (
            project(
                dimensions[name],
                {
                    "dimension_name": lit(name),
                    "change_kind": lit(kind),
                    **member_columns,
                },
            )
            for kind, dimensions in (("removed", previous), ("added", current))
            for name, member_columns in _MEMBER_COLUMNS.items()
        ),
        allow_missing=True,
    )
    net_change = F.sum(expr("if(change_kind = 'added', 1, -1)")).alias("balance")
    members = (
        combined.groupBy(*combined.drop("change_kind").columns)
        .agg(net_change)
        .where("balance <> 0")
    )
    return members.withColumn(
        "change_kind", expr("if(balance > 0, 'added', 'removed')")
    ).select(*combined.columns)


def update_model(
    sources: Tables,
    change_logs: Tables,
    root: str,
    on_step: StepListener = lambda step: None,
) -> dict[str, DataFrame]:
    """Incrementally update the model under ``root`` from ``sources`` that already reflect ``change_logs``.

    Unchanged members keep their surrogate keys. Fact rows are recomputed only for orders affected directly
    or through a dimension; the rest are copied. The result is equivalent to a full refresh with the stored
    model's settings and is published the same way, so an interrupted run leaves the previous model readable.
    """
    spark = get_tables_session(sources)
    run_id = new_run_id()
    releases = Releases(spark, root)
    stored_model = read_model(spark, root)
    settings = releases.last_release().get("settings")
    if not settings or stored_model.keys() != {*DIMENSION_KEYS, "fact_sales"}:
        raise ValueError(
            f"the model in {root} has declared dimensions or unknown settings, and needs a full refresh"
        )
    with releases.building(run_id) as staging_dir:
        rebuilt_dims = {
            "dim_geolocation": dim_geolocation(sources["geolocation"]),
            "dim_date": dim_date(sources["orders"]),
        }
        staged_tables = write_tables(rebuilt_dims, staging_dir)
        dim_inputs = (
            (
                CUSTOMER,
                add_geo_key(
                    sources["customers"],
                    "customer_zip_code_prefix",
                    staged_tables["dim_geolocation"],
                ),
            ),
            (
                SELLER,
                add_geo_key(
                    sources["sellers"],
                    "seller_zip_code_prefix",
                    staged_tables["dim_geolocation"],
                ),
            ),
            (
                PRODUCT,
                add_english_category(sources["products"], sources["translation"]),
            ),
        )
        diff_plans = {
            spec.name: _diff_members(stored_model[spec.name], source_df, spec)
            for spec, source_df in dim_inputs
        }
        member_diffs = materialize_all(diff_plans, "unshared-members")
        change_plans = {
            spec.name: _build_member_changes(
                stored_model[spec.name], member_diffs[spec.name], spec
            )
            for spec, _ in dim_inputs
        }
        member_changes = materialize_all(change_plans, "members")
        staged_tables |= write_tables(
            {
                name: _apply_member_changes(
                    stored_model[name], member_changes[name], DIMENSION_KEYS[name]
                )
                for name in member_changes
            },
            staging_dir,
        )
        on_step("dimensions")

        order_filter = KeyFilter(
            materialize(
                _find_affected_orders(sources, change_logs, member_changes),
                "reached-orders",
            ),
            ["order_id"],
        )
        # The few false positives among the candidate lines match no order, so they produce no fact rows.
        lines = order_filter.candidates(sources["order_items"])
        affected_sources = {
            "orders": order_filter.with_match(sources["orders"]),
            "order_items": lines,
        }
        recomputed_sales = fact_sales(
            {**sources, **affected_sources}, staged_tables, settings["customer_match"]
        )
        merged_sales = order_filter.without_match(stored_model["fact_sales"]).union(
            recomputed_sales
        )
        staged_tables["fact_sales"] = write_table(
            merged_sales, f"{staging_dir}/fact_sales", settings["fact_partitions"]
        )
        on_step("fact")
    return releases.release(run_id, staged_tables, settings=settings)


def _diff_members(
    dimension: DataFrame, source_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return members found only in ``dimension`` (with their keys) or only in ``source_df``, using a single shuffle."""
    combined = dimension.unionByName(
        project(source_df, spec.attributes), allowMissingColumns=True
    )
    is_current = bool_or(isnull(spec.key)).alias("is_current")
    members = combined.groupBy(*spec.attributes).agg(
        F.max(spec.key).alias(spec.key), is_current
    )
    return members.where(isnull(spec.key) | ~col("is_current")).drop("is_current")


def _build_member_changes(
    dimension: DataFrame, member_diff: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the dimension members to insert (``is_new``) or delete, with their surrogate keys."""
    deletes = member_diff.where(isnotnull(spec.key))
    inserts = new_members(dimension, member_diff.where(isnull(spec.key)), spec)
    return inserts.withColumn("is_new", lit(True)).unionByName(
        deletes.withColumn("is_new", lit(False))
    )


def _apply_member_changes(
    dimension: DataFrame, member_changes: DataFrame, key: str
) -> DataFrame:
    return without_match(dimension, member_changes, key).unionByName(
        member_changes.where("is_new").drop("is_new")
    )


def _find_affected_orders(
    sources: Tables, change_logs: Tables, member_changes: Tables
) -> DataFrame:
    def find_affected_rows(source: str, dimension: str) -> DataFrame:
        return KeyFilter(
            member_changes[dimension], [BUSINESS_KEYS[dimension]]
        ).with_match(sources[source])

    def union_ids(
        key: str, source_names: list[str], *extra_dfs: DataFrame
    ) -> DataFrame:
        return union_all(
            df.select(key)
            for df in (
                *extra_dfs,
                *(change_logs[name] for name in source_names if name in change_logs),
            )
        )

    affected_customers, *affected_line_dfs = run_concurrently(
        get_tables_session(sources),
        partial(find_affected_rows, "customers", "dim_customer"),
        partial(find_affected_rows, "order_items", "dim_product"),
        partial(find_affected_rows, "order_items", "dim_seller"),
    )
    account_ids = materialize(
        union_ids("customer_id", ["customers"], affected_customers), "reached-accounts"
    )
    account_orders = KeyFilter(account_ids, ["customer_id"]).with_match(
        sources["orders"]
    )
    return union_ids(
        "order_id", ["orders", "order_items"], account_orders, *affected_line_dfs
    ).distinct()
