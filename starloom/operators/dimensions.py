"""Build dimension tables from declarative specs, generate surrogate keys and attach them to facts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from starloom.functions.keys import tuple_hash
from starloom.functions.text import quoted
from starloom.operators.fan_out import fan_out_join
from starloom.operators.joins import lookup, with_match
from starloom.operators.rows import (
    Tables,
    as_expression,
    single_row_df,
    project,
    union_all,
)

# Hash bits in a 63-bit surrogate key. The other three disambiguate up to eight colliding members.
_HASH_BITS = 60


@dataclass(frozen=True)
class DimensionSpec:
    """Definition of dimension ``name``, with one member per combination of ``attributes`` in table ``source``.

    ``attributes`` maps attribute names to expressions: column names, SQL strings or any ``Column``.
    """

    name: str
    source: str
    attributes: Mapping[str, Column | str]
    key: str


def with_surrogate_key(
    df: DataFrame,
    key: str,
    grain: Sequence[str] | None = None,
    hash_bits: int = _HASH_BITS,
) -> DataFrame:
    """Deduplicate rows and add a unique, non-negative 64-bit surrogate ``key`` in a single shuffle.

    The high bits are a hash of the ``grain`` (all columns by default), so keys are deterministic across
    runs, partitionings and executor failures. A few collisions are expected among billions of members,
    so the low bits enumerate members with the same hash. Only colliding members are collected into one
    row; duplicates are removed map-side before the shuffle.
    """
    member = struct(*map(quoted, df.columns))
    buckets = df.groupBy(_base_key(grain or df.columns, hash_bits)).agg(
        collect_set(member).alias("members")
    )
    return _assign_member_keys(buckets.withColumn("taken", lit(0)), key, hash_bits)


def dimension_members(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the distinct dimension members without keys. Null attributes are kept and compare as equal."""
    return project(df, spec.attributes).distinct()


def build_dimension(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build a dimension table with one row and surrogate key per member."""
    return with_surrogate_key(project(df, spec.attributes), spec.key)


def new_members(
    dimension: DataFrame,
    df: DataFrame,
    spec: DimensionSpec,
    hash_bits: int = _HASH_BITS,
) -> DataFrame:
    """Return members of ``df`` missing from ``dimension``, with keys. Appending them preserves existing keys."""
    base_key = _base_key(list(spec.attributes), hash_bits)
    incoming_df = project(df, spec.attributes)
    # Only existing members that share a hash with an incoming row matter. The hash is the key's high bits.
    existing_base_key = col(spec.key).bitwiseAND(-(2 ** (63 - hash_bits)))
    colliding_df = with_match(
        dimension.withColumn("slot", existing_base_key),
        incoming_df.select(base_key),
        "slot",
    )
    combined_df = colliding_df.unionByName(
        incoming_df.select("*", base_key), allowMissingColumns=True
    )
    member = struct(*map(quoted, spec.attributes))
    is_existing = isnotnull(spec.key)
    buckets = combined_df.groupBy("slot").agg(
        array_except(collect_set(member), collect_set(when(is_existing, member))).alias(
            "members"
        ),
        F.max(spec.key).alias("last_key"),
    )
    return _assign_member_keys(
        buckets.withColumn("taken", expr("coalesce(last_key - slot + 1, 0)")),
        spec.key,
        hash_bits,
    )


def _base_key(grain: Sequence[str], hash_bits: int) -> Column:
    """Return the first key in the range reserved for the grain's hash."""
    return shiftleft(
        shiftrightunsigned(tuple_hash(grain), 64 - hash_bits), 63 - hash_bits
    ).alias("slot")


def _assign_member_keys(buckets: DataFrame, key: str, hash_bits: int) -> DataFrame:
    """Assign consecutive keys to the ``members`` of each hash bucket, starting at ``slot + taken``."""
    capacity = 2 ** (63 - hash_bits)
    exploded = buckets.selectExpr(
        "slot",
        "taken",
        "posexplode(sort_array(array_distinct(members))) AS (place, member)",
    )
    key_sql = f"if(taken + place < {capacity}, slot + taken + place, raise_error('too many members share a hash'))"
    return exploded.select("member.*", expr(key_sql).alias(key))


def attach_key(df: DataFrame, dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add the dimension's surrogate key to each source row using a null-safe join on the attributes."""
    join_keys = {f"_attribute_{name}": name for name in spec.attributes}
    source_df = df.withColumns(
        {
            alias: as_expression(spec.attributes[name])
            for alias, name in join_keys.items()
        }
    )
    return lookup(source_df, dimension, join_keys, [spec.key], nulls_match=True).drop(
        *join_keys
    )


def resolve_keys(df: DataFrame, dimensions: Tables) -> DataFrame:
    """Left join each ``{business key: dimension}`` entry to add its columns, including surrogate keys.

    Unmatched rows get nulls. A row whose business key matches several members is repeated per match.
    """
    for business_key, dimension in dimensions.items():
        df = fan_out_join(df, dimension, business_key, "left")
    return df


def members_with_inferred(
    master_df: DataFrame, facts: DataFrame, business_key: str
) -> DataFrame:
    """Build a member for every ID in ``master_df`` or ``facts``, so that early-arriving facts can be resolved.

    ``member_kind`` is ``listed`` for IDs in ``master_df``, ``inferred`` for IDs found only in ``facts``, or
    ``unknown`` for the single member representing null IDs. An inferred member keeps its key when its
    master record arrives.
    """
    business_id = col(business_key).cast("string").alias("business_id")
    id_sources = [
        master_df.select(business_id, lit(True).alias("is_listed")),
        facts.select(business_id, lit(True).alias("is_used")),
        single_row_df(master_df.sparkSession),
    ]
    kind = (
        when(isnull("business_id"), "unknown")
        .when(bool_or("is_listed"), "listed")
        .otherwise("inferred")
    )
    members = (
        union_all(id_sources, allow_missing=True)
        .groupBy("business_id")
        .agg(kind.alias("member_kind"), count("is_used").alias("line_count"))
    )
    return with_surrogate_key(members, "member_key", ["business_id"])
