"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles, using parity sketches.

1. Split each document's sketch into segments, with more segments for larger size bands. Two similar sets
   must match on one of their rarest segments, so only those become join keys (see ``parity``).
2. Deduplicate identical sets, group them by join key and verify each against its group's pivot, the set
   with the smallest id. This connects a group of near duplicates in linear time.
3. Compare members of a pivot group that are still in different components, in tiles of bounded size:
   prefilter by the Hamming distance between sketches, then verify the remaining candidates exactly.

Every pair that could merge two components is checked, so the components match those of the full join.
Only ``find_similar_pairs`` lists pairs within a component, by running step 3 on all members.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm import parity
from starloom.llm.buckets import assign_buckets
from starloom.llm.corpus import materialize_step
from starloom.llm.count_min import estimated_counts, find_repeated_keys
from starloom.llm.words import mix_hash, sizes_to_offsets
from starloom.operators.graph import connected_components
from starloom.operators.joins import lookup, skew_join, without_match
from starloom.storage.workspace import materialize_scoped

_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, shingles binary"
_EDGES_SCHEMA = "a bigint, b bigint"
_TILE_SHINGLES = 500_000
# Per-set overhead added to the shingle count, so that tiles of very small sets are also bounded.
_SET_WEIGHT = 200


def similarity_components(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    bucket_bytes: int | None = None,
    tile_shingles: int = _TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    Each text is represented by the set of its 64-bit shingle hashes, after ASCII lowercasing. Two documents
    share an edge if the Jaccard similarity of their sets is greater than or equal to ``threshold``.
    ``component_id`` is the smallest id in the connected component.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or empty texts have no
    shingles and never match, and long texts are not truncated. Rows with the same id are treated as one
    document that can match on any of their texts. Rows with a null id never match and get a null
    component. Extra columns are ignored, and empty input yields an empty result.
    """
    ratio = _as_ratio(threshold)

    def build_components() -> DataFrame:
        sets_df = _build_keyed_sets(documents, ratio, shingle_words, bucket_bytes)
        components_df = _cluster_similar_sets(sets_df, ratio, tile_shingles)
        labelled_df = lookup(sets_df, components_df, {"doc_id": "node"}, ["component"])
        return labelled_df.selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )

    return materialize_scoped(
        documents.sparkSession, "similarity-components", build_components
    )


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    tile_shingles: int = _TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``a < b``) and a mapping from ``doc_id`` to ``representative``.

    Each set is identified by its representative, the smallest id with that set, so exact duplicates add no
    pairs. The pair count is quadratic in the number of near duplicates. Unmatched documents may be missing
    from both DataFrames. Edge cases are handled as in ``similarity_components``.
    """
    ratio = _as_ratio(threshold)
    nodes_df, doc_nodes_df, members_df = _group_candidate_sets(
        _build_keyed_sets(documents, ratio, shingle_words, None)
    )
    all_members_df = members_df.union(
        members_df.selectExpr("pivot", "pivot AS node").distinct()
    )
    tiles = _build_tiles(
        all_members_df.withColumn("component", col("node")), nodes_df, tile_shingles
    )
    edges_df = tiles.applyInArrow(
        lambda tile: _find_tile_edges(ratio, tile, every_pair=True), _EDGES_SCHEMA
    )
    pairs_df = edges_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    return pairs_df, doc_nodes_df.withColumnRenamed("node", "representative").distinct()


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate ``documents``, keeping the row with the smallest id in each component and all its columns.

    Ties on id are broken by the smallest text. Rows with a null id are always kept.
    """
    id_counts_df = (
        similarity_components(documents, threshold, shingle_words)
        .groupBy("doc_id", "component_id")
        .count()
    )
    rows_df = documents.select("doc_id", struct("*").alias("row"))
    deduped_df = without_match(
        rows_df, id_counts_df.where("doc_id <> component_id OR count > 1"), "doc_id"
    )
    duplicate_ids_df = id_counts_df.where("doc_id = component_id AND count > 1")
    if not duplicate_ids_df.isEmpty():
        first_row = min_by("row", struct("row.text")).alias("row")
        deduped_df = deduped_df.union(
            skew_join(rows_df, duplicate_ids_df, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
    return deduped_df.select("row.*")


def _as_ratio(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _build_keyed_sets(
    documents: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    bucket_bytes: int | None,
) -> DataFrame:
    """Compute each row's shingle count, plus the digest, join keys and shingle set for match candidates."""
    buckets = assign_buckets(
        documents.select(col("doc_id").cast("long"), "text"), bucket_bytes
    )
    num_shards = buckets.count

    def extract_segment_keys(table: pa.Table) -> np.ndarray:
        return _compute_segment_keys(
            parity.shingle_sets(table["text"], shingle_words), threshold
        )[0]

    def build_set_records(
        _: int, table: pa.Table, count_messages: pa.Table
    ) -> pa.Table:
        shingle_sets = parity.shingle_sets(table["text"], shingle_words)
        segment_keys, band_spans = _compute_segment_keys(shingle_sets, threshold)
        counts = estimated_counts(segment_keys, count_messages, num_shards)
        join_keys = [segment_keys[:0]] * len(shingle_sets)
        for row, band, slack, span in band_spans:
            join_keys[row] = np.append(
                join_keys[row],
                parity.join_keys(segment_keys[span], counts[span], band, slack),
            )
        is_candidate = table["doc_id"].is_valid().to_numpy() & np.array(
            [len(keys) > 0 for keys in join_keys]
        )
        serialized = [
            shingles.tobytes() if keep else None
            for shingles, keep in zip(shingle_sets, is_candidate)
        ]
        columns = {
            "doc_id": table["doc_id"],
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [
                    data and blake2b(data, digest_size=16).digest()
                    for data in serialized
                ],
                pa.binary(),
            ),
            "keys": pa.array(
                [keys.view(np.int64) for keys in join_keys], pa.list_(pa.int64())
            ),
            "shingles": pa.array(serialized, pa.binary()),
        }
        return pa.table(columns)

    segment_counts_df = materialize_step(
        find_repeated_keys(buckets, extract_segment_keys), "shared-segments"
    )
    return materialize_step(
        buckets.apply_with(segment_counts_df, build_set_records, _SETS_SCHEMA),
        "shingle-sets",
    )


def _compute_segment_keys(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, list[tuple[int, int, int, slice]]]:
    """Return a flat array of all segment keys and a (row, band, slack, key slice) tuple per set and band."""
    bands = [
        (row, *band)
        for row, shingles in enumerate(sets)
        for band in parity.bands_of(len(shingles), threshold)
    ]
    band_keys = [parity.segment_keys(sets[row], band) for row, band, _ in bands]
    offsets = sizes_to_offsets([len(keys) for keys in band_keys]).tolist()
    band_spans = [
        (*entry, slice(start, stop))
        for entry, start, stop in zip(bands, offsets, offsets[1:])
    ]
    # Rehash because an even number of positions cancels out a key's high bits, which determine its shard.
    return mix_hash(np.concatenate([np.empty(0, np.uint64), *band_keys])), band_spans


def _group_candidate_sets(
    keyed_sets_df: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the deduplicated candidate sets, the ``doc_id`` to ``node`` mapping and each pivot's members."""
    sets_df = keyed_sets_df.where("digest IS NOT NULL")
    payload_aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "keys", "shingles")
    )
    nodes_df = materialize_step(
        sets_df.groupBy("digest").agg(F.min("doc_id").alias("node"), *payload_aggs),
        "distinct-sets",
    )
    doc_nodes_df = skew_join(
        sets_df.select("digest", "doc_id"), nodes_df.select("digest", "node"), "digest"
    ).drop("digest")

    postings_df = nodes_df.select(explode("keys").alias("key"), "node")
    pivots_df = postings_df.groupBy("key").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    matched_df = skew_join(
        postings_df, pivots_df.where("last > pivot").drop("last"), "key"
    )
    return (
        nodes_df,
        doc_nodes_df,
        materialize_step(
            matched_df.where("node > pivot").select("pivot", "node").distinct(),
            "pivot-members",
        ),
    )


def _cluster_similar_sets(
    sets_df: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return ``node`` and ``component`` for every document that matches another."""
    nodes_df, doc_nodes_df, members_df = _group_candidate_sets(sets_df)
    pairs_df = skew_join(members_df, nodes_df.select("node", "shingles"), "node")
    pairs_df = skew_join(
        pairs_df,
        nodes_df.selectExpr("node AS pivot", "shingles AS pivot_shingles"),
        "pivot",
    )
    pivot_edges_df = pairs_df.mapInArrow(
        partial(_verify_pairs, threshold), _EDGES_SCHEMA
    )
    initial_labels_df = _materialize_components(
        materialize_step(pivot_edges_df.union(doc_nodes_df), "pivot-links")
    )

    labelled_df = lookup(
        members_df, initial_labels_df, "node", ["component"]
    ).withColumn("component", coalesce("component", "node"))
    tiles = _build_tiles(labelled_df, nodes_df, tile_shingles)
    tile_edges_df = materialize_step(
        tiles.applyInArrow(
            lambda tile: _find_tile_edges(threshold, tile), _EDGES_SCHEMA
        ),
        "tile-links",
    )
    labels_df = (
        initial_labels_df
        if tile_edges_df.isEmpty()
        else _merge_components(
            initial_labels_df, _materialize_components(tile_edges_df)
        )
    )
    min_nodes_df = labels_df.groupBy("component").agg(F.min("node").alias("smallest"))
    return skew_join(labels_df, min_nodes_df, "component").selectExpr(
        "node", "smallest AS component"
    )


def _materialize_components(edges_df: DataFrame) -> DataFrame:
    return materialize_scoped(
        edges_df.sparkSession,
        "linked-documents",
        lambda: connected_components(edges_df, "a", "b"),
    )


def _merge_components(labels_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Relabel components using ``merges_df``, whose nodes are components of ``labels_df`` or unlabelled documents."""
    joined_df = lookup(
        labels_df,
        merges_df.selectExpr("node", "component AS merged"),
        {"component": "node"},
        ["merged"],
    )
    return (
        joined_df.selectExpr("node", "coalesce(merged, component) AS component")
        .union(merges_df)
        .distinct()
    )


def _verify_pairs(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            _decode_shingle_sets(batch["shingles"]),
            _decode_shingle_sets(batch["pivot_shingles"]),
        )
        is_similar = pa.array(
            [parity.is_similar(*pair, threshold) for pair in pairs], pa.bool_()
        )
        yield pa.record_batch({"a": batch["pivot"], "b": batch["node"]}).filter(
            is_similar
        )


def _decode_shingle_sets(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_py(), np.uint64) for value in column)


def _build_tiles(
    members_df: DataFrame, nodes_df: DataFrame, tile_shingles: int
) -> GroupedData:
    """Group shingle sets into comparison tiles for each pivot whose members span multiple components.

    Every cross-component pair includes a member outside the pivot's largest component, flagged as ``stray``.
    Those members are partitioned into row blocks and all members into column blocks, so the cost stays
    linear for a large group dominated by one component.
    """
    weighted_df = skew_join(
        members_df,
        nodes_df.select("node", (col("n_shingles") + _SET_WEIGHT).alias("weight")),
        "node",
    )
    component_weights_df = weighted_df.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids_df = component_weights_df.groupBy("pivot").agg(
        max_by("component", "weight").alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("rows"),
        ceil(F.sum("weight") / tile_shingles).alias("columns"),
    )
    unresolved_df = skew_join(
        members_df, materialize_step(grids_df.where("rows > 0"), "tile-grids"), "pivot"
    )
    outside_largest = col("component") != col("largest")
    row_block, column_block = (
        pmod(xxhash64("node"), count_col) for count_col in ("rows", "columns")
    )
    row_blocks, column_blocks = (
        sequence(lit(0), col(count_col) - 1) for count_col in ("rows", "columns")
    )
    entries_type = (
        "array<struct<row_block: bigint, column_block: bigint, in_row: boolean>>"
    )
    column_entries = transform(
        row_blocks, lambda row: struct(row, column_block, lit(False))
    ).cast(entries_type)
    row_entries = transform(
        column_blocks, lambda column: struct(row_block, column, lit(True))
    ).cast(entries_type)
    tile_entries = inline(
        when(outside_largest, concat(column_entries, row_entries)).otherwise(
            column_entries
        )
    )
    with_shingles_df = skew_join(
        unresolved_df, nodes_df.select("node", "shingles"), "node"
    )
    tiled_df = with_shingles_df.select(
        "pivot", "component", outside_largest.alias("stray"), "shingles", tile_entries
    )
    return tiled_df.groupBy("pivot", "row_block", "column_block")


def _find_tile_edges(
    threshold: Fraction, tile: pa.Table, every_pair: bool = False
) -> pa.Table:
    """Return edges between a tile's row and column components: all if ``every_pair``, else a spanning forest."""
    shingle_sets = list(_decode_shingle_sets(tile["shingles"]))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    width = parity.sketch_width(int(sizes.mean()))
    sketches = np.stack(
        [parity.folded_sketch(shingles, width) for shingles in shingle_sets]
    )
    in_row, outside_largest, components = (
        tile[name].to_numpy() for name in ("in_row", "stray", "component")
    )
    labels, edges = components.copy(), []
    for row in np.flatnonzero(in_row):
        # Pairs with both members outside the largest component appear in both orders, so check only one.
        candidates = np.flatnonzero(
            ~in_row
            & (labels != labels[row])
            & ~(outside_largest & (components > components[row]))
        )
        may_match = parity.may_be_similar(
            sketches[row],
            sizes[row],
            sketches[candidates],
            sizes[candidates],
            threshold,
        )
        for other in candidates[may_match].tolist():
            if labels[other] != labels[row] and parity.is_similar(
                shingle_sets[row], shingle_sets[other], threshold
            ):
                edges.append((components[row], components[other]))
                if not every_pair:
                    labels[labels == labels[other]] = labels[row]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
