"""Equi-joins structured so that Spark can split skewed keys across tasks.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle and
no downstream operator relies on its partitioning. An aggregation on the join key, before or after the
join, silently disables this and sends the whole key to one task. ``skew_join`` therefore also joins on a
hash of the key. This matches the same rows, but produces a partitioning adjacent operators can't reuse.

None of these joins forces a broadcast. Spark broadcasts a side when its size is under the session's
threshold and shuffles it otherwise; pass ``F.broadcast(df)`` for a side you know is small enough.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from starloom.functions.text import quoted

JoinKey = str | Sequence[str] | Mapping[str, str]


def _normalize_join_keys(on: JoinKey) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKey,
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on shared column names or on ``{left name: right name}``, keeping the left key columns.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Inner joins handle skew on either
    side; for the other join types, put the skewed side on the left.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot split the hot keys of a {how!r} join")
    join_keys = _normalize_join_keys(on)
    aliases = {name: f"_right_key_{i}" for i, name in enumerate(join_keys.values())}
    key_cols = (
        [quoted(name) for name in join_keys],
        [aliases[name] for name in join_keys.values()],
    )
    key_types = _common_types(left, right, join_keys)
    hash_args = (
        ", ".join(f"CAST({name} AS {dtype})" for name, dtype in zip(cols, key_types))
        for cols in key_cols
    )
    eq_operator = " <=> " if nulls_match else " = "
    conditions = [
        "hash({}) = hash({})".format(*hash_args),
        *(eq_operator.join(pair) for pair in zip(*key_cols)),
    ]
    return left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def _common_types(
    left: DataFrame, right: DataFrame, join_keys: Mapping[str, str]
) -> list[str]:
    """Return the wider type of each join key pair, since equal values of different types can hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if all(
        left_types[left_key] == right_types[right_key]
        for left_key, right_key in join_keys.items()
    ):
        return [left_types[name] for name in join_keys]
    return [
        dtype
        for _, dtype in left.select(*join_keys)
        .union(right.select(*join_keys.values()))
        .dtypes
    ]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    columns: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Left join ``columns`` from ``lookup_df``. Unmatched rows get nulls; multiple matches produce one row each."""
    join_keys = _normalize_join_keys(on)
    aliases = {left_key: f"_lookup_key_{i}" for i, left_key in enumerate(join_keys)}
    key_exprs = (
        f"{quoted(join_keys[left_key])} AS {alias}"
        for left_key, alias in aliases.items()
    )
    return skew_join(
        df,
        lookup_df.selectExpr(*key_exprs, *map(quoted, columns)),
        aliases,
        "left",
        nulls_match,
    )


def _keys_of(lookup_df: DataFrame, on: JoinKey) -> DataFrame:
    return lookup_df.select(*_normalize_join_keys(on).values()).distinct()


def with_match(
    df: DataFrame, lookup_df: DataFrame, on: JoinKey, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key exists in ``lookup_df`` (semi join). Lookup keys are deduplicated before the shuffle."""
    return skew_join(df, _keys_of(lookup_df, on), on, "left_semi", nulls_match)


def without_match(
    df: DataFrame, lookup_df: DataFrame, on: JoinKey, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key doesn't exist in ``lookup_df`` (anti join)."""
    return skew_join(df, _keys_of(lookup_df, on), on, "left_anti", nulls_match)


def flag_match(
    df: DataFrame, lookup_df: DataFrame, on: JoinKey, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key exists in ``lookup_df``."""
    keys_df = _keys_of(lookup_df, on).withColumn(flag_col, lit(True))
    return skew_join(df, keys_df, on, "left").withColumn(flag_col, isnotnull(flag_col))
