"""Job configuration, so that jobs can run in any environment without code changes."""

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from importlib.resources import files
from pathlib import Path
from typing import Any

from starloom.operators.dimensions import DimensionSpec
from starloom.plans.facts import CUSTOMER_MATCHES
from starloom.quality.rules import AcceptedValues, Rule, rules_from_config
from starloom.sources.csv import BINDINGS
from starloom.sources.parquet import table_file, table_name

SOURCE_FORMATS = ("csv", "csv_parts", "zip", "parquet", "csv_table", "zip_table")

_CHOICES = {
    "source_format": SOURCE_FORMATS,
    "bind": BINDINGS,
    "customer_match": CUSTOMER_MATCHES,
}
_DEFAULTS = tomllib.loads(
    (files("starloom") / "defaults.toml").read_text(encoding="utf-8")
)


@dataclass(frozen=True)
class QualityConfig:
    """Data quality configuration for the source tables.

    Attributes:
        accepted_order_status: Allowed order status values.
        rules: Key, referential integrity and any other rules. Source tables are named ``shop_<source>``.
    """

    accepted_order_status: Sequence[str]
    rules: Sequence[Rule] = ()

    @classmethod
    def from_mapping(cls, section: Mapping[str, Any] | None = None) -> "QualityConfig":
        """Parse a ``data_quality`` section, falling back to ``defaults.toml`` for missing keys."""
        values = _validate_setting_keys(
            cls, {**_DEFAULTS["data_quality"], **(section or {})}
        )
        return cls(values["accepted_order_status"], rules_from_config(values["rules"]))

    def status_rule(self) -> AcceptedValues:
        """Build the accepted-values rule for ``order_status``."""
        return AcceptedValues(
            table_name("orders"), ["order_status"], values=self.accepted_order_status
        )

    def all_rules(self) -> list[Rule]:
        """Return the configured rules followed by the order status rule."""
        return [*self.rules, self.status_rule()]


@dataclass(frozen=True)
class RefreshConfig:
    """Input, output, modeling and validation settings for a model refresh.

    Attributes:
        source_path: Source directory, or the Parquet table that contains the raw files.
        output_path: Output directory, with one Parquet subdirectory per model table.
        source_format: ``csv`` for files of any size with one schema per source, ``csv_parts`` for many
            smaller files whose schemas may differ, ``zip`` for archives, ``parquet`` for typed tables,
            and ``csv_table`` or ``zip_table`` for raw files stored in a table.
        files: Per-source file, directory, pattern or archive member, overriding the default ``<source>.csv``
            or ``shop_<source>.parquet``.
        optional_sources: Sources treated as empty when missing. Any other missing source raises an error.
        bind: Whether CSV fields map to columns by header ``name`` or by ``position``.
        time_format: Spark datetime pattern for ``csv`` files whose timestamps don't start with the year.
        staging_path: Directory that keeps extracted archives between runs. Defaults to one under ``output_path``.
        profiling_path: If set, each run writes a JSON model profile here and a source profile under ``sources``.
        customer_match: ``address`` joins a sale to the ordering account's address. ``person`` joins it
            to every address of that customer, which counts the sale once per address.
        dimensions: Dimensions to write in addition to the five built-in ones. Those derived from ``orders``
            or ``order_items`` also add a foreign key to the fact table.
        partition_fact_by_day: Whether to partition the fact table by ``date_key``, enabling partition pruning
            for date-filtered reports. Worthwhile once a day's data fills a file.
        quality: If set, the stored model and the sources are validated before the model is published.
        year, top: Year and row limit of the category report.
    """

    source_path: str
    output_path: str
    source_format: str = "csv"
    files: Mapping[str, str] = field(default_factory=dict)
    optional_sources: Sequence[str] = ()
    bind: str = "name"
    time_format: str | None = None
    staging_path: str | None = None
    profiling_path: str | None = None
    customer_match: str = "address"
    dimensions: Sequence[DimensionSpec] = ()
    partition_fact_by_day: bool = False
    quality: QualityConfig | None = None
    year: int = 2018
    top: int = 10

    def __post_init__(self):
        for name, allowed in _CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> "RefreshConfig":
        """Parse the ``data``, ``model`` and ``report`` sections. A ``data_quality`` section enables validation."""
        values = {}
        for section in ("data", "model", "report"):
            values |= _validate_setting_keys(cls, settings.get(section) or {})
        values["dimensions"] = tuple(
            DimensionSpec(**spec) for spec in values.get("dimensions", ())
        )
        if "data_quality" in settings:
            values["quality"] = QualityConfig.from_mapping(settings["data_quality"])
        return cls(**values)

    def fact_partitions(self) -> list[str]:
        """Return the fact table's partition columns."""
        return ["date_key"] if self.partition_fact_by_day else []

    def file_of(self, source: str) -> str:
        """Return the configured file name for a source, or the default for the source format."""
        default_name = (
            table_file(source) if self.source_format == "parquet" else f"{source}.csv"
        )
        return self.files.get(source, default_name)


def read_settings(path: str) -> dict[str, Any]:
    """Load settings from a JSON, TOML or YAML file. YAML requires PyYAML."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return json.loads(text)
    if path.endswith(".toml"):
        return tomllib.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            f"reading {path} needs PyYAML; a .json or .toml file works without it"
        ) from error
    return yaml.safe_load(text)


def _validate_setting_keys(
    config_cls: type, values: Mapping[str, Any]
) -> Mapping[str, Any]:
    """Raise ``ValueError`` on unknown keys, which are most likely misspelled settings."""
    if unknown_keys := sorted(
        values.keys() - {setting.name for setting in fields(config_cls)}
    ):
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
    return values
