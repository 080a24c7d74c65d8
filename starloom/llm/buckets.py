"""Corpus-wide lookups for every word or window of a text, without one Spark row per key or a broadcast.

Documents are partitioned into buckets of several megabytes, and keys into the same number of shards. A bucket
sends each shard its distinct keys as a *message*, one row of packed arrays. Shards respond in the same format, and
responses are cogrouped with the bucket's documents. Bucket and shard counts grow with the corpus, bounding group size.
To limit skew, a key is sent once per bucket regardless of its frequency, and duplicate texts are distributed by ID.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from starloom.llm.words import as_binary, from_binary, run_starts

_SMALLEST_BUCKET = 4 << 20
_LARGEST_BUCKET = 64 << 20
# Bytes of text whose keys one message should hold to amortize the per-row overhead.
_TEXT_BYTES_PER_MESSAGE = 400
# Per-row overhead in addition to the text, so that buckets of empty texts are also bounded.
_ROW_BYTES = 100


@dataclass(frozen=True)
class Buckets:
    """Documents assigned to ``count`` buckets, identified by the ``bucket`` column."""

    rows: DataFrame
    count: int

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func(bucket, documents)`` to each bucket."""
        return self.rows.groupBy("bucket").applyInArrow(
            lambda key, documents: func(key[0].as_py(), documents), schema
        )

    def apply_with(
        self,
        messages_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each bucket with its incoming messages and apply ``func(bucket, documents, messages)``."""
        cogrouped = self.rows.groupBy("bucket").cogroup(messages_df.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda key, documents, messages: func(key[0].as_py(), documents, messages),
            schema,
        )


def assign_buckets(documents: DataFrame, bucket_bytes: int | None = None) -> Buckets:
    """Assign rows to buckets by hashing ``doc_id`` and ``text``, with at least one bucket per core.

    The message count can be quadratic in the bucket count, so the default bucket size scales with the square root
    of the corpus size, from 4 MB to 64 MB. A Python worker needs about twenty times the bucket size in memory.
    """
    total_bytes = (
        documents.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0]
        or 0
    )
    bucket_bytes = bucket_bytes or min(
        max(isqrt(total_bytes * _TEXT_BYTES_PER_MESSAGE), _SMALLEST_BUCKET),
        _LARGEST_BUCKET,
    )
    num_buckets = max(
        total_bytes // bucket_bytes + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    bucket = pmod(xxhash64("doc_id", "text"), lit(num_buckets)).cast("int")
    return Buckets(documents.withColumn("bucket", bucket), num_buckets)


def apply_per_shard(
    messages_df: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func(shard, messages)`` to each shard that has incoming messages."""
    return messages_df.groupBy("receiver").applyInArrow(
        lambda key, messages: func(key[0].as_py(), messages), schema
    )


def shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard using its upper 32 bits. The mapping preserves sort order."""
    return (keys >> 32) * num_shards >> 32


class MessageSchema:
    """Schema for one message type, mapping each array field to a NumPy dtype."""

    def __init__(self, **fields: type):
        self.fields = fields
        self.schema = ", ".join(
            ["sender int", "receiver int", *(f"{name} binary" for name in fields)]
        )

    def pack(self, sender: int, receivers: np.ndarray, *arrays: np.ndarray) -> pa.Table:
        """Serialize the arrays into one row per run of consecutive entries with the same receiver."""
        starts = run_starts(receivers)
        offsets = np.append(starts, len(receivers))
        columns = {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": receivers[starts].astype(np.int32),
        }
        for (name, dtype), values in zip(self.fields.items(), arrays, strict=True):
            columns[name] = as_binary(values.astype(dtype, copy=False), offsets)
        return pa.table(columns)

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each entry's sender, then the field arrays, sorted by sender so task retries are deterministic."""
        messages = messages.sort_by("sender")
        arrays, offsets = zip(
            *(from_binary(messages[name], dtype) for name, dtype in self.fields.items())
        )
        return np.repeat(messages["sender"].to_numpy(), np.diff(offsets[0])), *arrays
