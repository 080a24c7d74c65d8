"""A baseline unigram language model that scores each text using corpus-wide word counts.

The vocabulary grows with the corpus, so it is never collected on one node. Each bucket of documents sends
its distinct words to their shards and receives their global counts (see ``buckets``).
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, xxhash64, zeroifnull

from starloom.llm.buckets import (
    MessageSchema,
    assign_buckets,
    apply_per_shard,
    shard_of,
)
from starloom.llm.corpus import materialize_step
from starloom.llm.words import split_words, segment_sums, word_hashes

_SMOOTHING = 0.5
_SUMS_SCHEMA = "doc_id bigint, content bigint, learns boolean, words bigint, known bigint, logs double, new_words bigint"

_COUNTS = MessageSchema(words=np.uint64, counts=np.uint32)
# ``credited`` is true for exactly one bucket per word, so summing it gives the vocabulary size.
_TOTALS = MessageSchema(words=np.uint64, totals=np.int64, credited=np.bool_)


def unigram_scores(
    documents: DataFrame, train_filter: Column, bucket_bytes: int | None = None
) -> DataFrame:
    """Score all ``documents`` (``doc_id``, ``text``) using word counts from the rows matching ``train_filter``.

    Texts are tokenized into ASCII-lowercased words, compared by 64-bit hash, plus an end-of-text token.
    Each row gets ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (total training tokens) and
    ``base_score``: its log10 probability, with add-0.5 smoothing over the vocabulary and one unknown token.
    ``content`` is a hash of the text that distinguishes rows with the same id.

    A null or empty text has only the end token, and long texts are not truncated. Duplicate rows count each time,
    null ids are preserved, extra columns are ignored, and empty input produces an empty result.
    """
    columns = col("doc_id").cast("long"), "text", xxhash64("text").alias("content")
    buckets = assign_buckets(
        documents.select(*columns, train_filter.eqNullSafe(True).alias("learns")),
        bucket_bytes,
    )
    totals = apply_per_shard(
        buckets.apply(partial(_count, buckets.count), _COUNTS.schema),
        _aggregate_word_counts,
        _TOTALS.schema,
    )
    doc_stats = materialize_step(
        buckets.apply_with(totals, _lookup_word_counts, _SUMS_SCHEMA), "word-scores"
    )

    train_aggs = (
        count_if("learns"),
        F.sum(when(col("learns"), col("words"))),
        F.sum("new_words"),
    )
    n_end_tokens, n_train_words, vocab_size = doc_stats.agg(
        *map(zeroifnull, train_aggs)
    ).first()
    end_in_vocab = int(n_end_tokens > 0)
    smoothed_total = (
        n_train_words + n_end_tokens + _SMOOTHING * (vocab_size + end_in_vocab + 1)
    )
    n_tokens = col("words") + 1
    return doc_stats.select(
        *(
            "doc_id",
            "content",
            n_tokens.alias("n_tokens"),
            (col("known") + end_in_vocab).alias("n_known"),
        ),
        lit(n_train_words + n_end_tokens).cast("long").alias("train_tokens"),
        (
            col("logs")
            + math.log10(n_end_tokens + _SMOOTHING)
            - n_tokens * math.log10(smoothed_total)
        ).alias("base_score"),
    )


def _count(shards: int, bucket: int, documents: pa.Table) -> pa.Table:
    """Emit a bucket's distinct words with their training counts; words found only in held-out rows get 0."""
    words = split_words(documents["text"], lower=True)
    codes, unique_hashes = pd.factorize(word_hashes(words))
    counts = np.bincount(
        codes[np.repeat(documents["learns"].to_numpy(), words.counts)],
        minlength=len(unique_hashes),
    )
    order = np.argsort(unique_hashes)
    return _COUNTS.pack(
        bucket,
        shard_of(unique_hashes[order], shards),
        unique_hashes[order],
        counts[order],
    )


def _aggregate_word_counts(shard: int, parcels: pa.Table) -> pa.Table:
    senders, hashes, counts = _COUNTS.unpack(parcels)
    codes, unique_hashes = pd.factorize(hashes)
    totals, last_indices = np.zeros((2, len(unique_hashes)), np.int64)
    np.add.at(totals, codes, counts.astype(np.int64))
    last_indices[codes] = np.arange(len(codes))
    in_vocab = np.flatnonzero(totals[codes])
    return _TOTALS.pack(
        shard,
        senders[in_vocab],
        hashes[in_vocab],
        totals[codes[in_vocab]],
        last_indices[codes[in_vocab]] == in_vocab,
    )


def _lookup_word_counts(_: int, documents: pa.Table, parcels: pa.Table) -> pa.Table:
    _, vocab_hashes, totals, credited = _TOTALS.unpack(parcels)
    words = split_words(documents["text"], lower=True)
    vocab_indices = pd.Index(vocab_hashes).get_indexer(word_hashes(words))
    doc_stats = {
        "words": words.counts,
        "known": segment_sums(vocab_indices >= 0, words.bounds),
        "logs": segment_sums(
            np.log10(np.append(totals, 0) + _SMOOTHING)[vocab_indices], words.bounds
        ),
        "new_words": np.pad([credited.sum()], (0, len(documents) - 1)),
    }
    return pa.table(
        {
            **{name: documents[name] for name in ("doc_id", "content", "learns")},
            **doc_stats,
        }
    )
