"""Test that models produce the same scores after saving and loading. All texts and URLs are synthetic."""

import pytest
from pyspark.sql.functions import lit

from starloom.llm.compression_quality import fit_compression_model, score_quality
from starloom.llm.language_id import LanguageModel, fit_language_model, predict_language
from starloom.llm.lm_scoring import (
    TrainingSchedule,
    attention_scores,
    fit_attention_model,
    tokenize,
)
from starloom.llm.model_store import load_model, save_model
from starloom.llm.url_filter import UrlModel, judge_urls
from tests.llm.texts import prose, table


@pytest.fixture
def documents(spark):
    return table(
        spark,
        [
            (n, prose(n, 60, ["etaoins", "αεοτινσ"][n % 2]), ["en", "el"][n % 2])
            for n in range(20)
        ],
    )


@pytest.fixture
def assert_survives(spark, tmp_path):
    def assert_round_trip(score_fn, df, model):
        path = f"{tmp_path}/model.json"
        save_model(spark, model, path)
        assert (
            score_fn(df, load_model(spark, type(model), path)).collect()
            == score_fn(df, model).collect()
        )

    return assert_round_trip


@pytest.mark.parametrize("labelled", [0, 20])
def test_language_model_round_trip(documents, assert_survives, labelled):
    assert_survives(
        predict_language, documents, fit_language_model(documents.limit(labelled))
    )


def test_compression_model_round_trip(documents, assert_survives):
    labels_df = documents.selectExpr("doc_id", "doc_id % 2 AS quality")
    assert_survives(
        score_quality, documents, fit_compression_model(documents, labels_df)
    )


def test_attention_model_round_trip(documents, assert_survives):
    tokens_df = tokenize(documents, lit(True))
    assert_survives(
        attention_scores,
        tokens_df,
        fit_attention_model(tokens_df, schedule=TrainingSchedule([1], [0.05])),
    )


def test_url_model_round_trip(spark, assert_survives):
    pages_df = spark.range(5).selectExpr(
        "id AS page_id", "concat('https://example.org/', id) AS url"
    )
    assert_survives(judge_urls, pages_df, UrlModel([i / 7 - 1 for i in range(17)]))


def test_rejects_missing_file_overwrite_and_wrong_model_type(spark, tmp_path):
    path = f"{tmp_path}/model.json"
    with pytest.raises(FileNotFoundError):
        load_model(spark, UrlModel, path)
    save_model(spark, UrlModel([0.5, 1.0]), path)
    with pytest.raises(FileExistsError):
        save_model(spark, UrlModel([0.0, 0.0]), path)
    with pytest.raises(ValueError, match="holds a UrlModel"):
        load_model(spark, LanguageModel, path)
