"""Approximate nearest neighbours by inner product, using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of the rows' hashes, with one bit per random hyperplane. A query descends
every tree to its longest matching prefix. It then ascends all trees in step, one bit at a time, until it
has enough candidates, which are scored exactly.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors don't cause skew. Each
shard has its own forest and processes the queries in blocks, and the per-shard top-k results are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.words import positions_within

_HASH_BITS = 32
_HASH_BATCH_SIZE = 512
# Hyperplane hashes capture only direction, so rows whose norms differ by more than this factor get separate forests.
_LENGTH_RATIO = 1.15
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """Index and search settings. A forest of ``n`` rows yields at least ``effort * n ** 0.75`` candidates per query.

    The defaults achieve over 90% recall even on random directions, the hardest case.
    Clustered embeddings need a much lower ``effort``; use ``recall`` to tune it.
    """

    trees: int = 128
    effort: float = 3.5
    shard_rows: int = 16_384
    block_queries: int = 8192
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision, ties go to the smaller id, and rows with the query's own id are excluded. If there are ``k``
    or fewer other rows, all are returned.

    A row is skipped if its id is null, or its vector is null, empty or zero or has a null or non-finite
    component. Only vectors of the same dimension are compared. Results are deduplicated by id, keeping the
    highest score. Extra columns are ignored, and empty input produces an empty result.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    valid_queries = _filter_valid_vectors(queries)
    num_shards = valid_vectors.count() // settings.shard_rows + 1
    num_blocks = valid_queries.count() // settings.block_queries + 1
    group_keys = ["shard", "block", "dimension"]
    # Set the partition count explicitly: AQE sizes partitions by bytes and would underestimate this CPU-heavy stage.
    num_partitions = min(
        2 * num_shards * num_blocks,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    vector_shards = (
        valid_vectors.withColumn("shard", _hash_partition_id(num_shards))
        .withColumn("block", _explode_partition_ids(num_blocks))
        .repartition(num_partitions, *group_keys)
    )
    query_blocks = (
        valid_queries.withColumn("block", _hash_partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(num_shards))
        .repartition(num_partitions, *group_keys)
    )
    shard_results = (
        vector_shards.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, settings),
            from_arrow_schema(_NEIGHBOURS_SCHEMA),
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    merged = (
        shard_results.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = merged.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> float:
    """Compute recall@k for ``settings`` against an exhaustive search. Returns 1 if there are no true neighbours."""
    exhaustive = ForestSettings(
        effort=np.inf,
        shard_rows=settings.shard_rows,
        block_queries=settings.block_queries,
    )
    exact, approximate = (
        nearest_neighbours(vectors, queries, k, config)
        for config in (exhaustive, settings)
    )
    joined = exact.select("query_id", "vec_id").join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        coalesce(avg(isnotnull("rank").cast("double")), lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    columns = col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    return valid_vectors.select(*columns, size("embedding").alias("dimension"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


class PrefixForest:
    """An LSH forest stored as one sorted array, where each key is a tree index followed by a vector's hash."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._size, self._trees = len(vectors), trees
        self._planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], trees * _HASH_BITS), np.float32
        )
        keys = np.ascontiguousarray(self._keys_of(vectors).T)
        self._rows = np.argsort(keys, axis=1).astype(np.int32).ravel()
        keys.sort(axis=1)
        self._keys = keys.ravel()

    def candidates(self, queries: np.ndarray, wanted: float) -> Iterator[np.ndarray]:
        """Yield the rows sharing a prefix with each query, at the deepest level with at least ``wanted`` matches."""
        keys = self._keys_of(queries)
        for query_keys, depth in zip(keys, self._descend(keys).max(axis=1)):
            yield self._ascend(query_keys, depth, wanted)

    def _keys_of(self, vectors: np.ndarray) -> np.ndarray:
        directions = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        batches = (
            directions[start : start + _HASH_BATCH_SIZE]
            for start in range(0, len(vectors), _HASH_BATCH_SIZE)
        )
        hashes = np.concatenate(
            [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
        ).view(">u4")
        return np.arange(self._trees, dtype=np.uint64) << _HASH_BITS | hashes

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's longest prefix match length in its tree. The best match is adjacent in sort order."""
        positions = np.searchsorted(self._keys, keys)
        left_xor, right_xor = (
            self._keys.take(positions + offset, mode="clip") ^ keys
            for offset in (-1, 0)
        )
        return _HASH_BITS - np.frexp(np.minimum(left_xor, right_xor).astype(float))[1]

    def _ascend(self, keys: np.ndarray, depth: int, wanted: float) -> np.ndarray:
        for level in range(depth, 0, -1):
            suffix_mask = np.uint64((1 << _HASH_BITS - level) - 1)
            starts = np.searchsorted(self._keys, keys & ~suffix_mask)
            sizes = (
                np.searchsorted(self._keys, keys | suffix_mask, side="right") - starts
            )
            # Half the trees must meet their quota, or one cluster of duplicate vectors could end the search early.
            if 2 * np.count_nonzero(sizes >= wanted / self._trees) >= self._trees:
                seen = np.zeros(self._size, bool)
                seen[self._rows[np.repeat(starts, sizes) + positions_within(sizes)]] = (
                    True
                )
                if np.count_nonzero(seen) >= wanted:
                    return np.flatnonzero(seen)
        return np.arange(self._size)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    """Return the top ``k`` distinct ids in a shard for each query in a block."""
    if not len(shard) or not len(query_block):
        return _NEIGHBOURS_SCHEMA.empty_table()
    (ids, vectors), (query_ids, queries) = _to_numpy(shard), _to_numpy(query_block)
    # Over-fetch, because rows with duplicate ids may occupy several of the top ranks.
    fetch_k = k + 1 + len(ids) - len(np.unique(ids))
    log_norms = np.log(np.hypot.reduce(np.abs(vectors), axis=1))
    bands = (log_norms.max() - log_norms) // np.log(_LENGTH_RATIO)
    band_candidates = [
        _generate_candidates(
            np.flatnonzero(bands == band), vectors, queries, fetch_k, settings
        )
        for band in np.unique(bands)
    ]

    results = []
    for query_id, query, candidates in zip(query_ids, queries, zip(*band_candidates)):
        rows = np.concatenate(candidates)
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        if len(rows) > fetch_k:
            top_mask = scores >= np.partition(scores, -fetch_k)[-fetch_k]
            rows, scores = rows[top_mask], scores[top_mask]
        order = np.lexsort((ids[rows], -scores))
        top_k = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOURS_SCHEMA
    )


def _generate_candidates(
    rows: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    min_candidates: int,
    settings: ForestSettings,
) -> Iterator[np.ndarray]:
    """Generate each query's candidates from ``rows``. Skips building the forest if it would return every row."""
    num_candidates = max(settings.effort * len(rows) ** 0.75, min_candidates)
    if num_candidates >= len(rows):
        return (rows for _ in queries)
    forest = PrefixForest(vectors[rows], settings.trees, settings.seed)
    return (rows[indices] for indices in forest.candidates(queries, num_candidates))


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.astype(float).reshape(len(table), -1)
