"""Test the attention network against a reference implementation and check its scores on held-out texts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.llm.attention import AttentionNetwork, ModelShape, Table
from starloom.llm.corpus import read_corpus_table
from starloom.llm.lm_scoring import (
    AttentionModel,
    attention_scores,
    fit_attention_model,
    score_documents,
    tokenize,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    words,
)

SHAPE = ModelShape(context=5, stride=3, width=4, side=3)
VOCABULARY = 14


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    weights = rng.standard_normal(len(SHAPE.initial_weights(0))) / 2
    return AttentionNetwork(
        SHAPE, Table.from_counts(rng.integers(0, 50, VOCABULARY), SHAPE.side), weights
    )


def batched_log_probs(network, ids):
    batches = network.batches(np.array(ids), np.array([0, len(ids)]), size=2)
    cell_log_probs = np.concatenate(
        [network.log_probabilities(batch).ravel()[batch.real] for batch in batches]
    )
    return cell_log_probs + network.table.log_share[ids]


def reference_log_prob(network, ids, position):
    """Compute one token's log probability from the preceding tokens in its window, without batching or masking."""
    layers = SHAPE.split(network.weights)
    token_table = network.table
    window_start = (
        position - position % SHAPE.stride - (SHAPE.context - SHAPE.stride) - 1
    )
    context_cells = [
        token_table.cell_of[ids[i]] if i >= 0 else SHAPE.side**2
        for i in range(window_start, position)
    ]
    inputs = layers.cells[context_cells] + layers.places[: len(context_cells)]
    attention = np.exp(inputs @ (inputs[-1] @ layers.query))
    hidden = inputs[-1] + attention / attention.sum() @ inputs @ layers.value
    row, column = divmod(token_table.cell_of[ids[position]], SHAPE.side)
    row_scores = np.exp(hidden @ layers.row + token_table.row_prior)
    column_scores = np.exp(
        hidden * layers.gate[row] @ layers.column + token_table.column_prior[row]
    )
    return (
        np.log(
            row_scores[row]
            / row_scores.sum()
            * column_scores[column]
            / column_scores.sum()
        )
        + token_table.log_share[ids[position]]
    )


@pytest.mark.parametrize("length", [1, 3, 4, 20])
def test_windows_score_each_token_once_using_only_preceding_tokens(network, length):
    ids = np.random.default_rng(length).integers(0, VOCABULARY, length).tolist()
    assert batched_log_probs(network, ids) == pytest.approx(
        [reference_log_prob(network, ids, position) for position in range(length)]
    )


def test_next_token_probabilities_sum_to_one(network):
    probabilities = [
        np.exp(batched_log_probs(network, [3, 1, 4, 1, token])[-1])
        for token in range(VOCABULARY)
    ]
    assert sum(probabilities) == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    (batch,) = network.batches(
        np.arange(23) * 5 % VOCABULARY, np.array([0, 7, 23]), size=99
    )
    numerical_gradient = []
    for step in np.eye(len(network.weights)) * 1e-6:
        network_plus, network_minus = (
            AttentionNetwork(SHAPE, network.table, network.weights + sign * step)
            for sign in (1, -1)
        )
        numerical_gradient.append(
            (
                network_minus.log_probabilities(batch).sum()
                - network_plus.log_probabilities(batch).sum()
            )
            / 2e-6
        )
    assert network.gradient(batch) == pytest.approx(numerical_gradient, abs=1e-5)


def test_trained_model_beats_unigram_baseline_and_prefers_real_text(spark, small_dir):
    documents_df = read_corpus_table(spark, small_dir, "documents").select(
        "doc_id", "text"
    )
    held_out_rows = documents_df.where(
        "doc_id % 10 = 5 AND length(text) > 500"
    ).collect()
    # Shuffle the characters of the held-out texts to create negative examples.
    shuffled_rows = [
        (-doc_id, "".join(random.Random(0).sample(text, len(text))))
        for doc_id, text in held_out_rows
    ]
    combined_df = documents_df.union(
        table(spark, shuffled_rows).select("doc_id", "text")
    ).repartition(3)
    tokens_df = tokenize(combined_df, F.abs("doc_id") % 10 != 5)
    trained = fit_attention_model(tokens_df.where("learns"))
    untrained = AttentionModel(
        trained.shape, trained.table, trained.shape.initial_weights(0)
    )

    def score_per_subword(model):
        grouped_scores = attention_scores(tokens_df.where("NOT learns"), model).groupBy(
            col("doc_id") > 0
        )
        return dict(grouped_scores.agg(F.sum("score") / F.sum("n_subwords")).collect())

    trained_scores = score_per_subword(trained)
    baseline_scores = score_per_subword(untrained)
    assert trained_scores[True] > baseline_scores[True] + 0.5
    assert trained_scores[True] > trained_scores[False] + 1


@pytest.mark.parametrize("learns", [True, False])
def test_edge_case_rows_get_finite_scores(spark, learns):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(0, 9000)),
        (None, "one"),
        (3, "one"),
        (3, "another text"),
    ]
    scored_rows = score_documents(
        with_conflicting_columns(table(spark, rows)), lit(learns)
    ).collect()
    token_counts = [(doc_id, len(words(text)) + 1) for doc_id, text in rows]
    assert sorted(
        ((row.doc_id, row.n_tokens) for row in scored_rows), key=repr
    ) == sorted(token_counts, key=repr)
    assert {row.train_tokens for row in scored_rows} == {
        learns * sum(count for _, count in token_counts)
    }
    assert all(
        -math.inf < row.score < 0 and row.n_known == learns * row.n_tokens
        for row in scored_rows
    )
    empty_text_scores = [row.score for row in scored_rows if row.n_tokens == 1]
    assert empty_text_scores == pytest.approx(empty_text_scores[:1] * 3)
