"""Queries that run each corpus operator on a full table with production settings.

``data_dir`` contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2

from starloom.llm.compression_quality import fit_compression_model, score_quality
from starloom.llm.corpus import in_fold, read_corpus_table, extract_words
from starloom.llm.jaccard_join import similarity_components
from starloom.llm.language_id import fit_language_model, predict_language
from starloom.llm.lm_scoring import score_documents
from starloom.llm.mixing import MixConfig, plan_mix, count_sampled_words
from starloom.llm.packing import pack_documents
from starloom.llm.prefix_forest import nearest_neighbours
from starloom.llm.quality_rules import evaluate_quality
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.url_examples import generate_seed_urls
from starloom.llm.url_filter import UrlRule, fit_url_model, judge_urls

MIX_RECIPE = MixConfig(weights=(3, 1, 2), total_share=1.5, max_epochs=2)

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is excluded from training and flagged ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=4, fold=2)
    predictions = predict_language(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a 0.75 Jaccard threshold on five-word shingles."""
    return similarity_components(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.75, shingle_words=5
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), capacity=2048
    ).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the unigram and attention models.

    One of five folds is excluded from training and flagged ``held_out``.
    """
    held_out = in_fold("doc_id", folds=5, fold=1)
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), learn_from=~held_out
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to a model trained on seed URLs."""
    return judge_urls(
        read_corpus_table(spark, data_dir, "pages"),
        fit_url_model(generate_seed_urls(spark)),
        URL_RULES,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a data mix 1.5 times the size of the corpus."""
    return count_sampled_words(
        plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_RECIPE)
    )


def compression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality.

    The labels of one of five folds, flagged ``held_out``, are excluded from training.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=5, fold=0)
    model = fit_compression_model(
        documents, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the approximate top 20 neighbours, by inner product, of every twentieth one."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, queries=vectors.where(col("vec_id") % 20 == 0), k=20
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        window=50,
    )
    digest = sha2(array_join(extract_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    results = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *metric_columns, "base_failed", "kept", "outliers")
