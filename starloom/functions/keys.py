"""Hash and null-check expressions for composite keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starloom.functions.text import quoted


def tuple_hash(columns: Sequence[str]) -> Column:
    """Compute a deterministic 64-bit hash of the columns.

    Spark's hash skips nulls, so ``('a', null)`` and ``(null, 'a')`` would collide. Each value is
    prefixed with a null indicator to prevent this.
    """
    return expr(
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in map(quoted, columns))})"
    )


def any_null(columns: Sequence[str]) -> Column:
    """Test whether any of the columns is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def all_null(columns: Sequence[str]) -> Column:
    """Test whether all of the columns are null."""
    return expr(" AND ".join(f"{quoted(name)} IS NULL" for name in columns))
