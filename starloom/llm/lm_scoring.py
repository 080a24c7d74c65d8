"""Score texts with a causal self-attention language model trained on the corpus itself.

Texts are tokenized once into a work table. Training runs for one epoch, split into a few phases: all tasks
start a phase from the same weights and run Adam on their own partition, then Spark averages the results
weighted by token count (local SGD). Tasks are stateless between phases, so failed tasks can be retried.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starloom.llm.attention import Adam, AttentionNetwork, ModelShape, Table
from starloom.llm.subwords import SharedTokenizer, append_end_token
from starloom.llm.word_counts import unigram_scores
from starloom.llm.words import as_binary, from_binary, rechunk_batches, segment_sums
from starloom.operators.joins import lookup
from starloom.storage.workspace import materialize_scoped, materialize

_CHUNK_BYTES = 1 << 20
_BATCH_WINDOWS = 128


@dataclass(frozen=True)
class TrainingSchedule:
    """Relative share of the training texts and learning rate for each phase.

    Early phases are short so that tasks synchronise their weights before they diverge too far.
    """

    shares: Sequence[int] = (1, 3, 8, 4)
    rates: Sequence[float] = (0.05, 0.04, 0.02, 0.005)
    seed: int = 0


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts with packed subword ``ids``. ``size`` is the vocabulary size; its last id is the end token."""

    rows: DataFrame
    size: int

    def where(self, condition: Column | str) -> "Tokens":
        return Tokens(self.rows.where(condition), self.size)


@dataclass(frozen=True)
class AttentionModel:
    """A trained network. Its size depends on its shape and the tokenizer, not on the corpus."""

    shape: ModelShape
    table: Table
    weights: np.ndarray

    def network(self) -> AttentionNetwork:
        return AttentionNetwork(self.shape, self.table, self.weights.copy())


def score_documents(
    documents: DataFrame,
    learn_from: Column,
    shape: ModelShape = ModelShape(),
    schedule: TrainingSchedule = TrainingSchedule(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Train on the rows of ``documents`` (``doc_id``, ``text``) where ``learn_from`` is true, then score all rows.

    Each row gets the columns of ``unigram_scores``, plus ``score`` (the model's log10 probability of the
    text, including the end token) and ``n_subwords`` (the number of tokens scored).

    Null or empty texts consist of just the end token, and long texts are not truncated. Identical texts get
    the same score, up to rounding. Duplicate rows each count, null ids are preserved, and extra columns are
    ignored. Without training rows, all subwords are equally likely. Empty input yields an empty result.
    """

    def build_scores() -> DataFrame:
        baseline_df = unigram_scores(documents, learn_from)
        tokens = tokenize(documents, learn_from, tokenizer_path)
        model = fit_attention_model(tokens.where("learns"), shape, schedule)
        join_keys = ["doc_id", "content"]
        score_cols = ["score", "n_subwords"]
        scores_df = (
            attention_scores(tokens, model)
            .groupBy(*join_keys)
            .agg(*(F.max(name).alias(name) for name in score_cols))
        )
        return lookup(
            baseline_df, scores_df, join_keys, score_cols, nulls_match=True
        ).drop("content")

    return materialize_scoped(documents.sparkSession, "model-scores", build_scores)


def tokenize(
    documents: DataFrame, learn_from: Column, tokenizer_path: str | None = None
) -> Tokens:
    """Tokenize texts and materialize ``doc_id``, ``content`` (text hash), ``learns`` (training flag) and ``ids``."""
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    vocab_size = tokenizer.vocabulary_size() + 1

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text", _CHUNK_BYTES):
            ids, offsets = append_end_token(
                *tokenizer.encode(chunk["text"]), vocab_size - 1
            )
            yield chunk.drop_columns("text").append_column(
                "ids", as_binary(ids.astype(_id_type(vocab_size)), offsets)
            )

    columns = (
        col("doc_id").cast("long"),
        xxhash64("text").alias("content"),
        learn_from.alias("learns"),
        "text",
    )
    tokens_df = documents.select(*columns).mapInArrow(
        encode_batches, "doc_id bigint, content bigint, learns boolean, ids binary"
    )
    return Tokens(materialize(tokens_df, "subword-ids"), vocab_size)


def fit_attention_model(
    tokens: Tokens,
    shape: ModelShape = ModelShape(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> AttentionModel:
    """Build the subword table from token frequencies, then train on ``tokens`` for one epoch."""
    token_counts = _sum_over_tasks(
        tokens.rows, partial(_count_ids, tokens.size), tokens.size
    )
    model = AttentionModel(
        shape,
        Table.from_counts(token_counts, shape.side),
        shape.initial_weights(schedule.seed),
    )
    hash_bucket = pmod(xxhash64("doc_id", "content"), lit(sum(schedule.shares)))
    for share, stop, rate in zip(
        schedule.shares, accumulate(schedule.shares), schedule.rates, strict=True
    ):
        train_fn = partial(_train, model, rate, schedule.seed)
        sums = _sum_over_tasks(
            tokens.rows.where(hash_bucket.between(stop - share, stop - 1)),
            train_fn,
            len(model.weights) + 1,
        )
        if sums[-1]:
            model = AttentionModel(
                shape, model.table, (sums[:-1] / sums[-1]).astype(np.float32)
            )
    return model


def attention_scores(tokens: Tokens, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``content``, ``score`` (log10 probability) and ``n_subwords`` for each row."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.network()
        for chunk, ids, offsets in _decode_token_batches(
            batches, len(model.table.cell_of)
        ):
            log_probs = segment_sums(model.table.log_share[ids], offsets)
            for batch in network.batches(ids, offsets, _BATCH_WINDOWS):
                np.add.at(
                    log_probs, batch.texts, network.log_probabilities(batch).sum(axis=1)
                )
            key_cols = {name: chunk[name] for name in ("doc_id", "content")}
            yield pa.record_batch(
                {
                    **key_cols,
                    "score": log_probs / np.log(10),
                    "n_subwords": np.diff(offsets),
                }
            )

    return tokens.rows.mapInArrow(
        score_batches, "doc_id bigint, content bigint, score double, n_subwords bigint"
    )


def _id_type(size: int) -> np.dtype:
    return np.min_scalar_type(size)


def _decode_token_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for chunk in rechunk_batches(batches, "ids", _CHUNK_BYTES):
        yield chunk, *from_binary(chunk["ids"], _id_type(size))


def _count_ids(size: int, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    return sum(
        (
            np.bincount(ids, minlength=size)
            for _, ids, _ in _decode_token_batches(batches, size)
        ),
        np.zeros(size),
    )


def _train(
    model: AttentionModel, rate: float, seed: int, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Train on one partition and return the weights scaled by its token count, with that count appended."""
    network = model.network()
    rng = np.random.default_rng(seed)
    num_tokens = 0
    optimiser = Adam(network.weights, rate)
    for _, ids, offsets in _decode_token_batches(batches, len(model.table.cell_of)):
        num_tokens += len(ids)
        for batch in network.batches(ids, offsets, _BATCH_WINDOWS, rng):
            optimiser.step(network.gradient(batch))
    return np.append(network.weights, 1.0) * num_tokens


def _sum_over_tasks(
    df: DataFrame,
    compute_vector: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute one vector per task and sum them element-wise in Spark. Only the ``size`` totals reach the driver."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    entries_df = df.select("ids").mapInArrow(
        emit_nonzero_entries, "place bigint, value double"
    )
    sums = entries_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)
