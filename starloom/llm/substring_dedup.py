"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

1. Count every sliding window of words in a count-min sketch, which can only overestimate.
2. Group only the windows estimated to repeat by a 96-bit fingerprint to find the first document containing
   each. There are no false negatives, and a false positive ends up in a singleton group.
3. Remove from each document the words covered by windows that first occur in an earlier document.

To avoid skew, a passage shared by millions of documents is reduced to one entry per bucket before either shuffle.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.text import quoted
from starloom.llm.buckets import (
    MessageSchema,
    assign_buckets,
    apply_per_shard,
    shard_of,
)
from starloom.llm.corpus import materialize_step
from starloom.llm.count_min import estimated_counts, find_repeated_keys
from starloom.llm.words import (
    Words,
    positions_within,
    span_hashes,
    split_words,
    segment_sums,
    word_hashes,
)

_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, length: bigint>>"

# ``shared`` is true if the window occurs in more than one document of the source bucket.
_CANDIDATES = MessageSchema(
    keys=np.uint64, checks=np.uint32, firsts=np.int64, shared=np.bool_
)
_DUPLICATES = MessageSchema(keys=np.uint64, checks=np.uint32, firsts=np.int64)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, bucket_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are compared without normalisation, and windows are matched against the original input. Every row is
    returned with its remaining ``text`` (spacing preserved), the original ``n_words``, ``n_removed``, and the
    ``removed`` word spans. Other columns pass through, unless one of those three overwrites them.

    Null, empty and short texts have no windows and are unchanged; long texts are not truncated. Duplicates
    within a document, or between rows with the same id, are not removed. Rows with a null id are unchanged
    and never cause removals from other rows. Empty input produces an empty result.
    """
    result_fields = StructType.fromDDL(_RESULT_SCHEMA)
    columns = [
        name for name in documents.columns if name.lower() not in result_fields.names
    ]
    aliases = {
        name: f"carried_{index}"
        for index, name in enumerate(columns)
        if name.lower() != "text"
    }
    passthrough_columns = [
        col(quoted(name)).alias(alias) for name, alias in aliases.items()
    ]
    buckets = assign_buckets(
        documents.select(col("doc_id").cast("long"), "text", *passthrough_columns),
        bucket_bytes,
    )

    repeated_keys = materialize_step(
        find_repeated_keys(buckets, lambda table: _Windows.of(table, window).keys),
        "repeated-windows",
    )
    candidates = buckets.apply_with(
        repeated_keys,
        partial(_emit_candidate_windows, window, buckets.count),
        _CANDIDATES.schema,
    )
    duplicates = apply_per_shard(
        candidates, _resolve_first_occurrences, _DUPLICATES.schema
    )

    schema = StructType(
        [*buckets.rows.select(*aliases.values(), "text").schema, *result_fields]
    ).toNullable()
    deduplicated = buckets.apply_with(
        duplicates,
        partial(_remove_duplicate_spans, window, to_arrow_schema(schema)),
        schema,
    )
    return deduplicated.select(
        *(col(aliases.get(name, "text")).alias(name) for name in columns),
        *result_fields.names,
    )


class _Windows(NamedTuple):
    """The sliding word windows of a bucket, each with its starting word index, document id and 64-bit key."""

    words: Words
    hashes: np.ndarray
    size: int
    starts: np.ndarray
    doc_ids: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, documents: pa.Table, size: int) -> "_Windows":
        words = split_words(documents["text"])
        hashes = word_hashes(words)
        counts = (
            np.maximum(words.counts - size + 1, 0)
            * documents["doc_id"].is_valid().to_numpy()
        )
        starts = np.repeat(words.bounds[:-1], counts) + positions_within(counts)
        doc_ids = np.repeat(documents["doc_id"].fill_null(0).to_numpy(), counts)
        return cls(
            words,
            hashes,
            size,
            starts,
            doc_ids,
            span_hashes(hashes, starts, starts + size),
        )

    def entries(
        self, selection: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint (64-bit key and 32-bit checksum) and document id of each selected window."""
        starts = self.starts[selection]
        checksums = span_hashes(
            self.hashes, starts, starts + self.size, variant=1
        ).astype(np.uint32)
        return self.keys[selection], checksums, self.doc_ids[selection]


def _group_fingerprints(
    keys: np.ndarray, checksums: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group entries by fingerprint and return each entry's group id and each group's minimum document id."""
    group_ids, fingerprints = pd.factorize(pd.factorize(keys)[0] << 32 | checksums)
    min_doc_ids = np.full(len(fingerprints), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return group_ids, min_doc_ids


def _emit_candidate_windows(
    window: int, shards: int, bucket: int, documents: pa.Table, suspects: pa.Table
) -> pa.Table:
    """Emit each distinct window that passes the count-min prefilter, with its minimum document id in the bucket."""
    windows = _Windows.of(documents, window)
    keys, checksums, doc_ids = windows.entries(
        estimated_counts(windows.keys, suspects, shards) > 1
    )
    group_ids, min_doc_ids = _group_fingerprints(keys, checksums, doc_ids)
    is_shared = np.zeros(len(min_doc_ids), bool)
    is_shared[group_ids[doc_ids > min_doc_ids[group_ids]]] = True
    representatives = np.empty(len(min_doc_ids), np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    order = np.argsort(keys[representatives])
    keys = keys[representatives[order]]
    checksums = checksums[representatives[order]]
    return _CANDIDATES.pack(
        bucket,
        shard_of(keys, shards),
        keys,
        checksums,
        min_doc_ids[order],
        is_shared[order],
    )


def _resolve_first_occurrences(shard: int, claims: pa.Table) -> pa.Table:
    """Send each candidate window's global minimum document id to every bucket that has a later occurrence."""
    senders, keys, checksums, local_min_ids, is_shared = _CANDIDATES.unpack(claims)
    group_ids, min_doc_ids = _group_fingerprints(keys, checksums, local_min_ids)
    is_duplicate = is_shared | (local_min_ids > min_doc_ids[group_ids])
    return _DUPLICATES.pack(
        shard,
        senders[is_duplicate],
        keys[is_duplicate],
        checksums[is_duplicate],
        min_doc_ids[group_ids[is_duplicate]],
    )


def _remove_duplicate_spans(
    window: int, schema: pa.Schema, _: int, documents: pa.Table, verdicts: pa.Table
) -> pa.Table:
    windows = _Windows.of(documents, window)
    _, *duplicates = _DUPLICATES.unpack(verdicts)
    matches = np.flatnonzero(pd.Index(windows.keys).isin(duplicates[0]))
    group_ids, min_doc_ids = _group_fingerprints(
        *map(np.concatenate, zip(windows.entries(matches), duplicates))
    )
    duplicate_starts = windows.starts[
        matches[min_doc_ids[group_ids[: len(matches)]] < windows.doc_ids[matches]]
    ]

    words = windows.words
    starts, stops = _merge_spans(duplicate_starts, window, words.bounds)
    bounds = np.searchsorted(starts, words.bounds)
    texts = documents["text"].cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(np.diff(bounds)):
        row_spans = slice(bounds[row], bounds[row + 1])
        texts[row] = _join_word_spans(
            words,
            [words.bounds[row], *stops[row_spans]],
            [*starts[row_spans], words.bounds[row + 1]],
        )
    relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [relative_starts, stops - starts], ["start", "length"]
    )
    results = {
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": segment_sums(stops - starts, bounds),
        "removed": pa.ListArray.from_arrays(bounds, spans),
    }
    return pa.table(
        {
            name: results[name] if name in results else documents[name]
            for name in schema.names
        }
    ).cast(schema)


def _merge_spans(
    starts: np.ndarray, window: int, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows within each text. ``starts`` must be in ascending order."""
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (np.diff(starts) > window) | np.isin(starts[1:], text_bounds)
    return starts[is_span_start], starts[np.roll(is_span_start, -1)] + window


def _join_word_spans(words: Words, starts: list[int], stops: list[int]) -> bytes:
    """Concatenate word spans, using the whitespace character that followed each span as the separator."""
    non_empty_spans = (
        (start, stop) for start, stop in zip(starts, stops) if start < stop
    )
    return b"".join(
        words.data[words.starts[start] : words.ends[stop - 1] + 1]
        for start, stop in non_empty_spans
    )[:-1]
