"""Full refresh: load the sources, write the star schema, validate and profile it, and build the report.

The new model is staged and validated alongside the current one, and is published only on success (see
``storage.releases``). An interrupted refresh leaves the previous model readable and can be rerun
without cleanup.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.config import RefreshConfig
from starloom.operators.dimensions import DimensionSpec, build_dimension
from starloom.operators.rows import Tables, row_counts, get_tables_session
from starloom.plans.dimensions import (
    DIMENSION_KEYS,
    dim_geolocation,
    build_fact_dimensions,
)
from starloom.plans.facts import fact_sales
from starloom.plans.reports import top_categories
from starloom.plans.validation import (
    validate_settings,
    enforce_source_rules,
    validate_model,
)
from starloom.quality.drift import compute_drift_since_last_run
from starloom.quality.profile_store import new_run_id, save_profile
from starloom.quality.profiles import estimate_profile, profile_completeness
from starloom.sources.catalog import load_sources
from starloom.sources.schemas import SOURCE_SCHEMAS, Schemas
from starloom.storage.releases import Releases
from starloom.storage.sinks import run_concurrently, write_table, write_tables
from starloom.storage.workspace import work_scope

log = logging.getLogger(__name__)

StepListener = Callable[[str], None]


class UnfinishedModelError(RuntimeError):
    """Raised when the model is read before any refresh has completed."""


@dataclass(frozen=True)
class RefreshResult:
    """The tables and reports produced by a refresh.

    Attributes:
        run_id: Identifier of this run in the journal and the saved profiles.
        model: DataFrames that read the stored tables, keyed by table name.
        dimension_rows: Row count of each dimension.
        report: Top categories by revenue.
        checks, profile: Quality check report and saved model profile, if configured.
        drift: Comparison of the model profile with the previously saved one, if any.
        source_profile, source_drift: Profile and drift of the sources, including rows the model drops.
    """

    run_id: str
    model: dict[str, DataFrame]
    dimension_rows: dict[str, int]
    report: DataFrame
    checks: DataFrame | None
    profile: DataFrame | None
    drift: DataFrame | None
    source_profile: DataFrame | None
    source_drift: DataFrame | None


def refresh(
    spark: SparkSession, config: RefreshConfig, schemas: Schemas = SOURCE_SCHEMAS
) -> RefreshResult:
    """Rebuild the model from the configured sources.

    A missing source, an unreadable archive, a misspelled setting or a failed blocking rule raises an
    error and leaves the stored model unchanged.
    """
    with work_scope(spark):
        return refresh_from_sources(load_sources(spark, config, schemas), config)


def refresh_from_sources(
    sources: Tables, config: RefreshConfig, on_step: StepListener = lambda step: None
) -> RefreshResult:
    """Rebuild the model from sources that are already loaded, and record the outcome in the journal.

    ``on_step`` is called after the ``dimensions`` and ``fact`` steps, and may raise to abort the run.
    """
    rules = config.quality.all_rules() if config.quality else []
    validate_settings(sources, rules, config.dimensions)
    enforce_source_rules(sources, rules)
    releases = Releases(get_tables_session(sources), config.output_path)
    run_id = new_run_id()
    with releases.building(run_id) as staging_dir:
        staged_tables, dimension_rows = _store_model(
            sources, config, staging_dir, on_step
        )
        checks, profile, source_profile = _validate_and_profile(
            staged_tables, sources, config, run_id
        )
    settings = {
        "customer_match": config.customer_match,
        "fact_partitions": config.fact_partitions(),
    }
    model = releases.release(
        run_id, staged_tables, dimension_rows=dimension_rows, settings=settings
    )
    report = top_categories(model, config.year, config.top)
    drift = source_drift = None
    if config.profiling_path:
        drift = compute_drift_since_last_run(profile, config.profiling_path, run_id)
        source_drift = compute_drift_since_last_run(
            source_profile, f"{config.profiling_path}/sources", run_id
        )
    return RefreshResult(
        run_id,
        model,
        dimension_rows,
        report,
        checks,
        profile,
        drift,
        source_profile,
        source_drift,
    )


def store_dimensions(
    sources: Tables, root: str, dimension_specs: Sequence[DimensionSpec] = ()
) -> dict[str, DataFrame]:
    """Write the dimensions under ``root`` and return DataFrames that read them back.

    Reading from storage ensures that downstream plans use the persisted keys, avoids recomputing
    dimensions, and lets Spark choose join strategies from actual file sizes.
    """
    dim_geo = write_table(
        dim_geolocation(sources["geolocation"]), f"{root}/dim_geolocation"
    )
    declared_dims = {
        spec.name: build_dimension(sources[spec.source], spec)
        for spec in dimension_specs
    }
    return {"dim_geolocation": dim_geo} | write_tables(
        build_fact_dimensions(sources, dim_geo) | declared_dims, root
    )


def get_refresh_status(spark: SparkSession, root: str) -> dict:
    """Return the last refresh's ``run_id`` and ``state``: running, failed (with its ``error``) or complete."""
    return Releases(spark, root).last_run()


def read_model(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the tables of the last completed refresh under ``root``."""
    if model := Releases(spark, root).read():
        return model
    state = get_refresh_status(spark, root).get("state", "missing")
    raise UnfinishedModelError(f"{root} has no model yet: its refresh is {state}")


def has_sales(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains a model with a non-empty fact table."""
    model = Releases(spark, root).read()
    return bool(model) and not model["fact_sales"].isEmpty()


def _store_model(
    sources: Tables, config: RefreshConfig, staging_dir: str, on_step: StepListener
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write the dimensions, then the fact table. Return the stored tables and the dimension row counts."""
    dimensions = store_dimensions(sources, staging_dir, config.dimensions)
    on_step("dimensions")

    def store_fact() -> DataFrame:
        sales_df = fact_sales(
            sources, dimensions, config.customer_match, config.dimensions
        )
        return write_table(
            sales_df, f"{staging_dir}/fact_sales", config.fact_partitions()
        )

    fact, dimension_rows = run_concurrently(
        get_tables_session(sources),
        store_fact,
        partial(_log_dimension_sizes, dimensions),
    )
    on_step("fact")
    return {**dimensions, "fact_sales": fact}, dimension_rows


def _log_dimension_sizes(dimensions: Tables) -> dict[str, int]:
    sizes = dict(sorted(row_counts(dimensions).collect()))
    for name, count in sizes.items():
        log.info("Stored %s with %d rows", name, count)
    return sizes


def _validate_and_profile(
    model: Tables, sources: Tables, config: RefreshConfig, run_id: str
) -> list[DataFrame | None]:
    """Return the check report and the saved model and source profiles, each ``None`` if not configured."""

    def run_quality_checks() -> DataFrame | None:
        if not config.quality:
            return None
        return validate_model(
            model, sources, config.quality.all_rules(), config.dimensions
        )

    def profile_model() -> DataFrame | None:
        if not config.profiling_path:
            return None
        keys = [*DIMENSION_KEYS.values(), *(spec.key for spec in config.dimensions)]
        return save_profile(
            estimate_profile(model, identifiers=keys), config.profiling_path, run_id
        )

    def profile_sources() -> DataFrame | None:
        if not config.profiling_path:
            return None
        return save_profile(
            profile_completeness(sources), f"{config.profiling_path}/sources", run_id
        )

    return run_concurrently(
        get_tables_session(model), run_quality_checks, profile_model, profile_sources
    )
