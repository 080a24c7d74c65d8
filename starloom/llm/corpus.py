"""Shared Spark helpers for corpus operators: tokenization, fold assignment, sampling and materialization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    xxhash64,
)

from starloom.storage.workspace import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_words(text: Column | str) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def in_fold(key_col: str, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``folds``, equals ``fold``. False for null keys."""
    return (crc32(col(key_col).cast("string")) % folds).eqNullSafe(fold)


def materialize_step(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize ``df`` to a work table and have Spark delete its shuffle files right after the write.

    The table replaces the shuffle files as the recovery point, so a multi-step job only needs enough disk
    for its largest step. The session's original cleanup setting is restored afterwards.
    """
    conf = df.sparkSession.conf
    original_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df, step_name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


def sample_per_label(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct, non-null (``key_col``, ``label``) pairs, roughly balanced by label.

    Sampling uses a hash of the key, so it is deterministic across runs. ``weight`` is the number of input
    rows each sampled row represents, and ``draw`` is a pseudorandom sort key.
    """
    labelled_df = df.select(key_col, "label").where(
        isnotnull("label") & isnotnull(key_col)
    )
    label_counts_df = materialize(labelled_df.groupBy("label").count(), "label-sizes")
    rows_per_label = max_rows / max(label_counts_df.count(), 1)
    uniform_hash = xxhash64(key_col) / 2.0**64 + 0.5
    weighted_df = labelled_df.join(label_counts_df, "label").select(
        key_col,
        "label",
        greatest(col("count") / rows_per_label, lit(1.0)).alias("weight"),
        (uniform_hash * col("count") / rows_per_label).alias("draw"),
    )
    return (
        weighted_df.where("draw <= 1")
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
    )
