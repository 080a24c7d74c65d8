"""Test the built-in corpus queries' schemas and physical plans, and compare with reference SQL where possible."""

import re

import pytest

from starloom.llm import queries, sql
from tests.comparison import get_physical_plan
from tests.llm.texts import assert_matches_sql

LEADING_COLUMNS = {
    queries.predicted_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.packed_pieces: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,"
    " sequence_id bigint, offset bigint",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
    " train_tokens bigint, base_score double, score double",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.compression_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    queries.passage_dedup: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
}
REFERENCE_SQL = {
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    queries.language_model_scores: sql.UNIGRAM_SCORES,
    queries.passage_dedup: sql.PASSAGE_DEDUP,
    queries.quality_verdicts: sql.TEXT_MEASURES,
}
JVM_ONLY_QUERIES = (queries.url_verdicts, queries.source_mix, queries.quality_verdicts)


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, empty_corpus_dir, query
):
    result_df = query(spark, empty_corpus_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    assert not re.search(
        "Cartesian|NestedLoop" + "|Python|Arrow|Pandas" * (query in JVM_ONLY_QUERIES),
        get_physical_plan(result_df),
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
