"""Tests for the language and quality classifiers on held-out documents and edge cases."""

import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import queries
from starloom.llm.compression_quality import fit_compression_model, score_quality
from starloom.llm.corpus import read_corpus_table, sample_per_label
from starloom.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    predict_language,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns

ALPHABETS = {"latin": "etaoins", "greek": "αεοτινσ", "rare": "kqwxyzu"}


def junk(seed, length):
    """Generate deliberately low-quality text."""
    return prose(seed, length).upper().replace(" ", "### ")


def test_sample_is_bounded_and_preserves_rare_label(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id > 99 THEN 'usual' END AS label"
    )
    sample_df = sample_per_label(df, "id", 200)
    counts = dict(sample_df.groupBy("label").count().collect())
    assert (
        counts.keys() == {"rare", "usual"}
        and counts["rare"] == 5
        and 60 < counts["usual"] <= 195
    )
    assert_rows_equal(sample_per_label(df.repartition(5), "id", 200), sample_df)


def test_language_model_is_accurate_and_calibrated_on_held_out_data(spark, small_dir):
    predictions = queries.predicted_languages(spark, small_dir).where("held_out")
    eval_df = predictions.join(
        read_corpus_table(spark, small_dir, "documents"), "doc_id"
    )
    accuracy, confidence, row_count = eval_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)", "count(*)"
    ).first()
    assert (
        200 < row_count < 300 and accuracy > 0.98 and abs(confidence - accuracy) < 0.03
    )


def test_language_model_handles_edge_cases(spark):
    train_rows = [
        (n, prose(n, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["latin", "greek"] * 20 + ["rare"])
    ]
    train_rows += [
        train_rows[0],
        (50, None, "ghost"),
        (51, "123", "ghost"),
        (52, "text", None),
        (None, "text", "ghost"),
    ]
    model = fit_language_model(with_conflicting_columns(table(spark, train_rows)))
    assert model.languages == sorted(ALPHABETS)

    mostly_greek = (
        f"{prose(1, 30, ALPHABETS['latin'])} {prose(2, 60_000, ALPHABETS['greek'])}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mostly_greek),
        (21, "ΤΟΝΑ ΙΣΕ"),
        (None, "quy kwux"),
        (3, "one"),
    ]
    predictions = predict_language(
        with_conflicting_columns(table(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {0, 1, 2, 5}
    assert {(20, "greek"), (21, "greek"), (None, "rare"), (3, "latin")} <= {
        row[:2] for row in predictions
    }
    assert len({row.score for row in predictions if row.doc_id == 3}) == 1


def test_l1_penalty_increases_sparsity_and_ties_resolve_to_first_language(spark):
    train_df = table(
        spark,
        [
            (n, prose(n, 40, ALPHABETS[lang]), lang)
            for n, lang in enumerate(list(ALPHABETS) * 9)
        ],
    )
    dense, sparse, zeroed = (
        fit_language_model(train_df, TrainingConfig(l1=l1)) for l1 in (0, 0.1, 1e9)
    )
    assert sparse.weights.size < dense.weights.size / 2
    assert (
        predict_language(train_df, sparse)
        .join(train_df, "doc_id")
        .where("lang <> lang_pred")
        .isEmpty()
    )
    assert {row.lang_pred for row in predict_language(train_df, zeroed).collect()} == {
        "greek"
    }


def test_language_is_undetermined_without_training_labels(spark):
    df = table(spark, [(1, "some text", None)])
    assert_rows_equal(predict_language(df, fit_language_model(df)), [(1, "und", 0.0)])


def test_quality_model_is_accurate_and_calibrated_on_held_out_data(spark, medium_dir):
    scored_df = queries.compression_scores(spark, medium_dir).where("held_out")
    eval_pdf = scored_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert (eval_pdf.predicted == eval_pdf.quality).groupby(
        eval_pdf.quality
    ).mean().min() > 0.88
    assert ((eval_pdf.score - eval_pdf.quality) ** 2).mean() < 0.02
    assert (eval_pdf.predicted == (eval_pdf.score >= 0.3)).all()


def test_quality_model_handles_edge_cases(spark):
    documents = [(n, (prose if n % 2 else junk)(n, 150)) for n in range(60)] + [
        (60, None),
        (1, prose(1, 150)),
    ]
    label_rows = [(n, n % 2) for n in range(62)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (4, 7),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = fit_compression_model(
        with_conflicting_columns(table(spark, documents)),
        with_conflicting_columns(labels),
    )

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{prose(70, 500)} {junk(71, 50_000)}"),
        *[(None, prose(72, 50_000))] * 2,
    ]
    results = score_quality(
        with_conflicting_columns(table(spark, rows)), model
    ).collect()
    scores = dict(results)
    assert len(results) == len(rows) == len(set(results)) + 1 and all(
        0 < score < 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[20] < 0.2 and scores[None] > 0.8


@pytest.mark.parametrize("labelled, expected", [(0, 0.5), (2, 0.75)])
def test_quality_score_falls_back_to_smoothed_prior_without_both_classes(
    spark, labelled, expected
):
    df = table(spark, [(0, "some text"), (1, None)])
    labels = spark.range(labelled).select(
        col("id").alias("doc_id"), lit(1).alias("quality")
    )
    assert_rows_equal(
        score_quality(df, fit_compression_model(df, labels)),
        [(0, expected), (1, expected)],
    )
