"""Sharded count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

A fixed-width sketch eventually saturates and reports every key as repeated, so this one is sharded by key.
Each document bucket builds a sparse sketch of its keys as hash codes and counts; the code determines a
key's counter in every row of its shard. A task merges all bucket sketches for one shard into dense
counters and sends each bucket the estimates for its keys that appear to occur more than once.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.buckets import Buckets, MessageSchema, apply_per_shard, shard_of

# One odd multiplier per sketch row. Four counters per key in each row give a false positive rate of about 1%.
_ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_COUNTERS_PER_KEY = 4

_SKETCH = MessageSchema(codes=np.uint32, counts=np.uint8)
_ESTIMATES = MessageSchema(codes=np.uint32, estimates=np.uint16)


def find_repeated_keys(
    buckets: Buckets, extract_keys: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Count the 64-bit hashes ``extract_keys`` finds in each bucket and return messages for ``estimated_counts``."""
    num_shards = buckets.count

    def build_sketch(bucket_id: int, documents: pa.Table) -> pa.Table:
        encoded_keys, counts = np.unique(
            _encode_keys(extract_keys(documents), num_shards), return_counts=True
        )
        return _SKETCH.pack(
            bucket_id, encoded_keys >> 32, encoded_keys, np.minimum(counts, 0xFF)
        )

    return apply_per_shard(
        buckets.apply(build_sketch, _SKETCH.schema), _merge_and_probe, _ESTIMATES.schema
    )


def estimated_counts(
    keys: np.ndarray, messages: pa.Table, num_shards: int
) -> np.ndarray:
    """Return the estimated corpus-wide count of each key in a bucket. Estimates are consistent across buckets.

    Counts are never underestimated, apart from saturation at 255 and above, so an estimate of 1 is exact.
    """
    shard_ids, codes, estimates = _ESTIMATES.unpack(messages)
    indices = pd.Index(shard_ids.astype(np.uint64) << 32 | codes).get_indexer(
        _encode_keys(keys, num_shards)
    )
    return np.append(estimates, np.uint16(1))[indices]


def _encode_keys(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each key's shard id (high 32 bits) and hash code (low 32 bits) into one integer."""
    return shard_of(keys, num_shards) << 32 | keys & 0xFFFFFFFF


def _merge_and_probe(shard: int, sketches: pa.Table) -> pa.Table:
    bucket_ids, codes, counts = _SKETCH.unpack(sketches)
    width = _COUNTERS_PER_KEY * len(codes)
    estimates = np.full(len(codes), 0xFFFF, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        counter_indices = (codes * np.uint32(multiplier)).astype(np.int64) * width >> 32
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, counter_indices, counts.astype(np.uint32))
        np.minimum(estimates, counters[counter_indices], out=estimates)
    is_repeated = estimates > 1
    return _ESTIMATES.pack(
        shard, bucket_ids[is_repeated], codes[is_repeated], estimates[is_repeated]
    )
