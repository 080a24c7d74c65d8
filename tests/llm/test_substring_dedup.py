"""Test passage deduplication against a brute-force index of all windows, and its count-min sketch prefilter."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starloom.llm.buckets import assign_buckets
from starloom.llm.count_min import estimated_counts, find_repeated_keys
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.words import split_words, word_hashes
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    words,
)


def brute_force_dedup(rows, window_size):
    def get_windows(doc_id, text):
        tokens = words(text) if doc_id is not None else []
        return [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in rows:
        for window in get_windows(doc_id, text):
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, window in enumerate(get_windows(doc_id, text))
            if min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        remaining_words = [
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        ]
        yield doc_id, remaining_words, len(words(text)), len(removed_positions), sorted(
            removed_positions
        )


@pytest.mark.parametrize("size", [1, 6, 50])
def test_passage_removal_matches_brute_force(spark, many_tasks, size):
    rng, passage = random.Random(size), prose(0, 60)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 80))) for _ in range(80)]
    texts += [f"{prose(n, n % 9)} {passage}\n{prose(-n, n % 4)}" for n in range(1, 60)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *[prose(99, 50)] * 40,
        prose(98, 49),
        prose(98, 49),
        f"{prose(97, 55)} " * 3,
        "z " * 5000,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -20),
        (None, passage),
        (-30, prose(96, 70)),
        (-30, prose(96, 70)),
        (-30, prose(96, 80)),
    ]
    result = remove_repeated_passages(
        table(spark, rows), size, bucket_bytes=10_000
    ).collect()
    actual = [
        (
            row.doc_id,
            words(row.text),
            row.n_words,
            row.n_removed,
            [
                start + offset
                for start, length in row.removed
                for offset in range(length)
            ],
        )
        for row in result
    ]
    assert_rows_equal(actual, brute_force_dedup(rows, size))


def test_preserves_whitespace_and_extra_columns(spark):
    documents_df = table(
        spark, [(1, " a b c "), (2, "x\t y\na  b\nc z"), (3, None), (4, "a b c")]
    )
    input_df = with_conflicting_columns(documents_df).withColumn(
        "seen.at", lit("2020-01-02 03:04:05").cast("timestamp")
    )
    result_df = remove_repeated_passages(input_df, window=3)
    expected = [(1, " a b c ", 3), (2, "x\t y\nz", 6), (3, None, 0), (4, "", 3)]
    assert_rows_equal(result_df.select("doc_id", "text", "n_words"), expected)
    assert_rows_equal(
        result_df.drop("text", "n_words", "n_removed", "removed"),
        input_df.drop("text", "n_words"),
    )


def test_sketch_never_underestimates_and_has_few_false_positives(spark):
    single_word_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(if(id < 3000, id % 1000, id)) AS text"
    )
    buckets = assign_buckets(single_word_df, bucket_bytes=200_000)
    n_shards = buckets.count

    def extract_keys(rows):
        return word_hashes(split_words(rows["text"]))

    def estimate_bucket_counts(_, rows, messages):
        counts = estimated_counts(extract_keys(rows), messages, n_shards)
        return pa.table({"doc_id": rows["doc_id"], "estimate": counts.astype("int32")})

    estimates = dict(
        buckets.apply_with(
            find_repeated_keys(buckets, extract_keys),
            estimate_bucket_counts,
            "doc_id long, estimate int",
        ).collect()
    )
    assert min(estimates[doc_id] for doc_id in range(3000)) >= 3
    assert sum(estimates[doc_id] > 1 for doc_id in range(3000, 20_000)) < 500
