"""Count the occurrences of each key in the columns checked by a set of rules.

Regardless of the number of rules, the keys of all parent and child tables are counted in a single
shuffle. Partial aggregation reduces hot keys before that shuffle, and no joins are needed.

Columns that reference the same parent key form a *domain*. Each is a *side* of that domain, and the parent
is side 0. For example, with ``orders.order_id`` as the parent and ``order_items.order_id`` as its child::

    domain  _part_0  rows_0  rows_1
    0       o1       1       3        a valid order with three lines
    0       o2       2       0        a duplicate order
    0       o9       0       1        an orphaned order line
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.types import IntegralType

from starloom.functions.keys import any_null
from starloom.functions.text import quoted
from starloom.operators.rows import Tables, union_all
from starloom.quality.rules import Key, KeyRule


class KeyCounts:
    """Per-key row counts (``counts``), their key column names (``parts``) and expressions over them.

    A key that is a single integral column on every side of its domain stays numeric. Others are cast to strings.
    """

    def __init__(self, tables: Tables, rules: Sequence[KeyRule]):
        if not rules:
            raise ValueError("there are no rules about keys to check")
        self._domains: dict[Key, list[Key]] = {}
        for rule in rules:
            sides = self._domains.setdefault(rule.listed_in(), [rule.listed_in()])
            if rule.key() not in sides:
                sides.append(rule.key())
        self.parts = [
            f"_part_{index}"
            for index in range(max(len(rule.columns) for rule in rules))
        ] + ["_number"]
        self._numbered = {
            parent
            for parent, sides in self._domains.items()
            if all(_is_integral_key(tables, side) for side in sides)
        }
        max_sides = max(map(len, self._domains.values()))
        count_aggs = (
            F.expr(f"count_if(side = {side}) AS rows_{side}")
            for side in range(max_sides)
        )
        self.counts = (
            self._mentions(tables).groupBy("domain", *self.parts).agg(*count_aggs)
        )

    def spelled(self, parent: Key, columns: Sequence[str]) -> list[str]:
        """Build SQL expressions for a key's ``parts`` in the domain of ``parent``. Unused parts are constants."""
        if parent in self._numbered:
            string_exprs, number_expr = [], f"bigint({quoted(columns[0])})"
        else:
            string_exprs, number_expr = [
                f"string({quoted(name)})" for name in columns
            ], "0L"
        padding = ["''"] * (len(self.parts) - len(string_exprs) - 1)
        return [
            f"{expr} AS {part}"
            for expr, part in zip([*string_exprs, *padding, number_expr], self.parts)
        ]

    def shown(self, rule: KeyRule) -> Column:
        """Format the rule's key as a pipe-delimited string."""
        parts = (
            ["_number"]
            if rule.listed_in() in self._numbered
            else self.parts[: len(rule.columns)]
        )
        return concat_ws("|", *parts)

    def listings(self) -> Column:
        """Return the key's row count in the parent table."""
        return col("rows_0")

    def checked_rows(self, rule: KeyRule) -> Column:
        """Return the key's row count in the rule's table, or null for a key from another domain."""
        domain = list(self._domains).index(rule.listed_in())
        side = self._domains[rule.listed_in()].index(rule.key())
        return F.expr(f"if(domain = {domain}, rows_{side}, NULL)")

    def failed_rows(self, rule: KeyRule) -> Column:
        """Return ``checked_rows`` if the key fails the rule, otherwise null."""
        return when(
            rule.fails(any_null(self.parts), self.listings()), self.checked_rows(rule)
        )

    def _mentions(self, tables: Tables) -> DataFrame:
        """Return one row per key occurrence, scanning each table once."""
        structs_by_table = defaultdict(list)
        for domain, (parent, sides) in enumerate(self._domains.items()):
            for side, (table, columns) in enumerate(sides):
                parts_sql = ", ".join(self.spelled(parent, columns))
                structs_by_table[table].append(
                    f"struct({domain} AS domain, {side} AS side, {parts_sql})"
                )
        return union_all(
            tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
            for table, structs in structs_by_table.items()
        )


def _is_integral_key(tables: Tables, key: Key) -> bool:
    fields = tables[key.table].select(*map(quoted, key.columns)).schema
    return len(fields) == 1 and isinstance(fields[0].dataType, IntegralType)
