"""Test the five pipeline stages on synthetic documents with duplicates, repeated passages and low-quality text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.storage.files import list_names
from starloom.storage.workspace import get_checkpoint_dir, materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    words,
)


def test_each_stage_processes_previous_stage_output(spark):
    passage = prose(100, 60)
    clean = [(n, prose(n, 200 + 90 * n), "en", "abc"[n % 3]) for n in range(12)]
    overlapping = [
        (20, f"{prose(20, 99)} {passage}"),
        (21, f"{passage}\n{prose(21, 99)}"),
        (22, passage),
    ]
    duplicates = [(30, clean[0][1]), (31, f"{clean[1][1]} and more")]
    low_quality = [
        (40, "spam " * 90),
        (41, prose(41, 90).replace(" ", "### ")),
        (42, None),
    ]
    documents_df = table(
        spark, clean + overlapping + duplicates + low_quality
    ).withColumn("n_chars", F.length("text").cast("long"))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, ""), name)
        results.append(documents_df.collect())
    filtered, deduplicated, passage_deduplicated, mixed, packed = results

    assert {row.doc_id for row in filtered} == {
        row[0] for row in clean + overlapping + duplicates
    }
    assert {row.doc_id for row in deduplicated} == {
        row[0] for row in clean + overlapping
    }
    assert {row[:2] for row in passage_deduplicated} == {row[:2] for row in clean} | {
        overlapping[0],
        (21, prose(21, 99)),
    }
    assert all(row.n_chars == len(row.text) for row in passage_deduplicated + mixed)
    n_words_before, n_words_after = (
        sum(len(words(row.text)) for row in rows)
        for rows in (passage_deduplicated, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=2)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(spark, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[(30, prose(1, 60))] * 2,
        (None, prose(2, 30_000), None, None),
        (None,) * 4,
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    result_df = stage(spark, documents_df, "")
    assert result_df.dtypes == documents_df.dtypes
    assert {(30, "extra"), (None, "extra")} <= {
        (row.doc_id, row.n_words) for row in result_df.collect()
    }


def test_pipeline_handles_edge_case_and_empty_corpora(
    spark, odd_corpus_dir, empty_corpus_dir
):
    sequence_lengths = (
        corpus_pipeline.run(spark, odd_corpus_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert max(length for _, length in sequence_lengths) == 2048
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_cli_writes_complete_sequences_and_refuses_to_overwrite(
    spark, odd_corpus_dir, tmp_path
):
    args = [odd_corpus_dir, f"{tmp_path}/sequences"]
    initial_checkpoints = list_names(spark, get_checkpoint_dir(spark))
    corpus_pipeline.main(args)
    sequences = spark.read.parquet(args[1]).collect()
    assert sequences and all(
        len(row.ids) == 4 * sum(part.length for part in row.parts) for row in sequences
    )
    assert list_names(spark, get_checkpoint_dir(spark)) == initial_checkpoints
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)
