"""Test source targets against iterative budget redistribution and verify mixed blocks at the word level."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, collect_list, lit

from starloom.llm.mixing import (
    MixConfig,
    build_block_texts,
    build_mixed_documents,
    permute_index,
    plan_mix,
    count_sampled_words,
)
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.texts import table, with_conflicting_columns, words

RECIPE = MixConfig(
    weights=(3, 1, 2), total_share=1.5, max_epochs=2, block_words=16, shard_blocks=40
)
SOURCES = ["hot", "hot", "hot", "B", "a", "é", "z", None]


def make_numbered_text(doc_id, length):
    return "\n".join(f"{doc_id}.{position}" for position in range(length))


ROWS = [
    (n, make_numbered_text(n, n * 7 % 53), "en", SOURCES[n % 8]) for n in range(160)
]
ROWS += [
    (200, None, "en", "void"),
    (201, " ", "en", "a"),
    (202, make_numbered_text(202, 3000), "en", "a"),
]


def expected_source_targets(source_sizes):
    weights = {
        name: (3, 1, 2)[n % 3]
        for n, name in enumerate(
            sorted(source_sizes, key=lambda name: (name is None, name))
        )
    }
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(source_sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * source_sizes[name]
            for name in uncapped
            if targets[name] > 2 * source_sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases_df = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permutation_exprs = (
        collect_list(permute_index(col("index"), col("size"), lit(key)))
        for key in (1, 2)
    )
    for size, first, second in (
        cases_df.groupBy("size").agg(*permutation_exprs).collect()
    ):
        assert sorted(first) == sorted(second) == list(range(size))
        assert size < 10 or sorted(first) != first != second


def test_mix_meets_source_targets_and_blocks_contain_sampled_words(spark, many_tasks):
    documents_df = with_conflicting_columns(table(spark, ROWS))
    mix = plan_mix(documents_df, RECIPE)
    count_rows = count_sampled_words(mix).collect()
    source_sizes = Counter()
    sampled_by_source = Counter()
    assert sorted(row[:2] for row in count_rows) == [
        (row[0], len(words(row[1]))) for row in ROWS
    ]
    for row in count_rows:
        source_sizes[row.source] += row.size
        sampled_by_source[row.source] += row.taken
    targets = expected_source_targets(source_sizes)
    assert all(
        row.source_size == source_sizes[row.source] and row.taken <= 2 * row.size
        for row in count_rows
    )
    assert {row.source: row.target for row in count_rows} == pytest.approx(targets)
    assert sampled_by_source == pytest.approx(targets, abs=0.5)

    blocks = build_block_texts(documents_df, mix).collect()
    word_counts = Counter(word for block in blocks for word in words(block.text))
    assert max(word_counts.values()) == 2
    sampled_by_document = Counter(
        int(word.split(".")[0]) for word in word_counts.elements()
    )
    assert sampled_by_document == Counter({row.doc_id: row.taken for row in count_rows})
    assert sorted(block.shard * 40 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(
            Counter(
                block.source for block in blocks if len(words(block.text)) != 16
            ).values()
        )
        <= 2
    )
    assert all(
        len({block.source for block in blocks if block.shard == shard}) > 2
        for shard in range(5)
    )

    mixed_df = build_mixed_documents(documents_df, mix)
    assert mixed_df.dtypes == documents_df.dtypes
    assert (
        "hashpartitioning(cast(key" not in get_physical_plan(mixed_df)
        and get_physical_plan(mixed_df).count("hashpartitioning(key") == 2
    )
    texts = [row.text for row in mixed_df.collect()]
    assert Counter(word for text in texts for word in words(text)) == word_counts
    assert len(set(texts) & {row[1] for row in ROWS}) > 100


def test_mix_is_deterministic_and_counts_duplicate_rows_separately(spark):
    documents_df = table(
        spark, [*ROWS[:40], *[(5, "a b c", "en", "z")] * 3, (None, "d e", "en", "z")]
    )
    config = replace(RECIPE, weights={"z": 50, "hot": 1, None: 1}, total_share=0.5)
    first_run = count_sampled_words(plan_mix(documents_df, config)).collect()
    assert_rows_equal(
        count_sampled_words(plan_mix(documents_df.repartition(5), config)), first_run
    )
    assert len(first_run) == 44 and {row.source for row in first_run if row.taken} == {
        "z",
        "hot",
        None,
    }
    assert all(row.taken == 2 * row.size for row in first_run if row.source == "z")
