"""Parquet tables that support key lookups without a full scan.

Each file is sorted by the key's hash bucket and written with small pages. A lookup filters on its keys'
buckets, and Parquet's page index skips the pages that contain none of them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    lit,
    pmod,
    xxhash64,
)

from starloom.operators.joins import skew_join
from starloom.operators.key_filter import KeyFilter
from starloom.storage.sinks import read_stored
from starloom.storage.workspace import materialize

BUCKET_COLUMN = "key_bucket"

_NUM_BUCKETS = 4096
_PAGE_ROWS = 1000


def write_for_lookups(df: DataFrame, key: str, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and its bucket column, without a shuffle, and read it back."""
    sorted_df = df.withColumn(BUCKET_COLUMN, _bucket_id(key)).sortWithinPartitions(
        BUCKET_COLUMN
    )
    sorted_df.write.mode("overwrite").option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    ).parquet(path)
    return read_stored(df.sparkSession, path, sorted_df.schema)


def matching(lookup_df: DataFrame, key: str, probes: DataFrame) -> DataFrame:
    """Return the rows of a lookup table whose key occurs in ``probes``.

    The keys are materialized first, so Spark knows their size when choosing between a broadcast and a shuffle join.
    """
    keys = materialize(probes.select(key).distinct(), "wanted-keys")
    # Collects at most 4,096 bucket IDs to the driver, regardless of the number of keys.
    buckets = keys.agg(collect_set(_bucket_id(key))).first()[0]
    return skew_join(_filter_by_buckets(lookup_df, buckets), keys, key, "left_semi")


def candidates_for(probes: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prunes a lookup table to the keys in ``probes``, with a few false positives.

    Pruning needs no shuffle and is sufficient when the table is joined with ``probes`` afterwards.
    """
    buckets, key_count = probes.agg(
        collect_set(_bucket_id(key)), approx_count_distinct(key)
    ).first()
    key_filter = KeyFilter(probes, [key], key_count)
    return lambda lookup_df: key_filter.candidates(
        _filter_by_buckets(lookup_df, buckets)
    )


def _filter_by_buckets(lookup_df: DataFrame, buckets: Sequence[int]) -> DataFrame:
    if len(buckets) < _NUM_BUCKETS:
        lookup_df = lookup_df.where(
            f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
    return lookup_df.drop(BUCKET_COLUMN)


def _bucket_id(key: str) -> Column:
    return pmod(xxhash64(col(key).cast("string")), lit(_NUM_BUCKETS)).cast("int")
