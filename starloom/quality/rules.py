"""Data quality rule definitions and their configuration format.

A ``RowRule`` validates each row independently. A ``KeyRule`` validates a key by its occurrence count,
which ``quality.checks`` computes.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from starloom.functions.keys import any_null
from starloom.functions.text import quoted


class Key(NamedTuple):
    """A reference to one or more columns of a table."""

    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Rule(ABC):
    """A check on ``columns`` of ``table``, reported under ``name``.

    A failure stops the job if the rule is ``blocking``; otherwise it is only reported.
    """

    table: str
    columns: Sequence[str]
    _: KW_ONLY
    name: str = ""
    blocking: bool = False

    def __post_init__(self):
        if isinstance(self.columns, str) or not self.columns:
            raise ValueError(
                f"{self.name} of {self.table} needs a list of columns, not {self.columns!r}"
            )

    def label(self) -> tuple[str, str, str]:
        """Return the ``check_name``, ``table_name`` and ``column_names`` that identify the rule in reports."""
        return self.name, self.table, ",".join(self.columns)

    def key(self) -> Key:
        """Return the table and columns being checked."""
        return Key(self.table, tuple(self.columns))

    def reads(self) -> set[Key]:
        """Return all columns that the check depends on."""
        return {self.key()}


class RowRule(Rule):
    """A rule evaluated on each row independently."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a condition that is true for rows that fail the rule and false otherwise."""


class KeyRule(Rule):
    """A rule evaluated across rows that share a key."""

    def listed_in(self) -> Key:
        """Return the parent key used for lookups, which defaults to the rule's own key."""
        return self.key()

    def reads(self) -> set[Key]:
        return {self.key(), self.listed_in()}

    @abstractmethod
    def fails(self, has_null: Column, match_count: Column) -> Column:
        """Return a condition that is true for keys that fail the rule, given their row count in ``listed_in()``."""


@dataclass(frozen=True, kw_only=True)
class NotNull(RowRule):
    """Fails rows with a null in any of the columns."""

    name: str = "not_null"

    def fails(self) -> Column:
        return any_null(self.columns)


@dataclass(frozen=True, kw_only=True)
class AcceptedValues(RowRule):
    """Fails rows where the single checked column does not exactly match one of ``values``."""

    values: Sequence[Any]
    allow_null: bool = True
    name: str = "accepted_values"

    def fails(self) -> Column:
        (column,) = self.columns
        return ~coalesce(
            col(quoted(column)).isin(list(self.values)), lit(self.allow_null)
        )


@dataclass(frozen=True, kw_only=True)
class UniqueKey(KeyRule):
    """Fails every row with a duplicate key. Keys containing a null pass; use ``NotNull`` to catch them."""

    name: str = "unique_key"

    def fails(self, has_null: Column, match_count: Column) -> Column:
        return ~has_null & (match_count > 1)


@dataclass(frozen=True, kw_only=True)
class PrimaryKey(KeyRule):
    """Fails every row whose key is duplicated or contains a null."""

    name: str = "primary_key"

    def fails(self, has_null: Column, match_count: Column) -> Column:
        return has_null | (match_count > 1)


@dataclass(frozen=True, kw_only=True)
class References(KeyRule):
    """Fails rows whose foreign key is missing from the ``parent`` table. As in SQL, keys containing a null pass.

    ``parent_columns`` defaults to the same names as ``columns``.
    """

    parent: str
    parent_columns: Sequence[str] | None = None
    name: str = "references"

    def listed_in(self) -> Key:
        return Key(self.parent, tuple(self.parent_columns or self.columns))

    def fails(self, has_null: Column, match_count: Column) -> Column:
        return ~has_null & (match_count == 0)


_RULE_TYPES = {
    rule_type.name: rule_type
    for rule_type in (NotNull, AcceptedValues, UniqueKey, PrimaryKey, References)
}


def rules_from_config(entries: Iterable[Mapping[str, Any]]) -> list[Rule]:
    """Build rules from config entries such as ``{check: unique_key, table: shop_orders, columns: [order_id]}``."""
    rules = []
    for entry in entries:
        settings = dict(entry)
        check = settings.pop("check", None)
        if check not in _RULE_TYPES:
            raise ValueError(
                f"check must be one of {tuple(_RULE_TYPES)}, not {check!r}"
            )
        rules.append(_RULE_TYPES[check](**settings))
    return rules
