"""Reference DuckDB SQL over the exports, used by tests to compute the queries' expected results.

Each ``<name>.sql`` corresponds to the query of that name. ``{{name}}`` includes another statement as a
subquery; statements used by several queries are in ``shared``. DuckDB lacks the hash function used for
surrogate keys, so statements that return keys call ``surrogate_key(member)``, which the tests define.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def expand_includes(sql: str) -> str:
    """Replace every ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{([\w/]+)}}", lambda match: f"({load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its includes."""
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )
