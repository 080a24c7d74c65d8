"""Test quality rules with outlier thresholds per language and source. The low-quality texts are synthetic."""

from starloom.llm import queries
from starloom.llm.corpus import read_corpus_table
from starloom.llm.quality_rules import evaluate_quality, filter_by_quality
from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns


def make_symbol_heavy_text(seed):
    return prose(seed, 80).replace(" ", " | ", 30)


def test_verdicts_match_labels(spark, small_dir):
    verdicts_df = queries.quality_verdicts(spark, small_dir).join(
        read_corpus_table(spark, small_dir, "labels"), "doc_id"
    )
    outcomes_df = verdicts_df.select("base_failed", "quality", "kept").distinct()
    assert_rows_equal(
        outcomes_df,
        [(True, 0, False), (True, 1, False), (False, 0, False), (False, 1, True)],
    )


def test_outlier_thresholds_depend_on_language_and_source(spark, many_tasks):
    rows = [(n, prose(n, 80), "en", "books") for n in range(400)]
    rows += [
        (n, make_symbol_heavy_text(n), *group)
        for n, group in enumerate([("en", "code"), (None, None)] * 55, 400)
    ]
    group_verdicts = {("en", "books"): False, ("en", "code"): True, (None, None): True}
    fallback_verdicts = {
        ("en", "small"): False,
        (None, "small"): True,
        ("rare", "code"): False,
    }
    probes = [
        (-n, make_symbol_heavy_text(0), *group)
        for n, group in enumerate(group_verdicts | fallback_verdicts, 1)
    ]
    results_by_id = {
        row.doc_id: row
        for row in evaluate_quality(table(spark, rows + probes)).collect()
    }
    assert all(results_by_id[row[0]].kept for row in rows)
    assert {
        probe[2:]: results_by_id[probe[0]].kept for probe in probes
    } == group_verdicts | fallback_verdicts
    assert results_by_id[-1].outliers == ["symbols"]


def test_text_exactly_at_base_threshold_passes(spark):
    rows = [
        (n_filler_words, f"{prose(3, 15)} {prose(4, n_filler_words)} {prose(3, 15)}")
        for n_filler_words in (29, 30)
    ]
    verdicts_df = evaluate_quality(table(spark, rows)).select(
        "n_words", "n_repeat_words", "base_failed"
    )
    assert_rows_equal(verdicts_df, [(59, 30, True), (60, 30, False)])


def test_filter_preserves_valid_rows_with_null_or_duplicate_ids(spark):
    valid_rows = [
        (20, prose(1, 50)),
        (20, prose(1, 50)),
        (None, prose(2, 60_000), None, None),
    ]
    invalid_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(1, 49)),
        (None, prose(5, 90).upper()),
        (22, "again " * 60_000),
    ]
    filtered_df = filter_by_quality(
        with_conflicting_columns(table(spark, valid_rows + invalid_rows))
    )
    assert_rows_equal(filtered_df, with_conflicting_columns(table(spark, valid_rows)))


def test_duplicates_do_not_skew_outlier_thresholds(spark):
    clean_rows = [(n, prose(n, 80)) for n in range(60)]
    low_quality_duplicates = [
        (n, prose(99, 80).replace(" ", "### ")) for n in range(60, 400)
    ]
    assert_rows_equal(
        filter_by_quality(table(spark, clean_rows + low_quality_duplicates)),
        table(spark, clean_rows),
    )
