"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained on a bounded sample using follow-the-regularised-leader (FTRL) with elastic-net
penalties (McMahan et al., KDD 2013), then calibrated by temperature scaling on a held-out split.
Prediction is a single pass over the texts, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from starloom.llm.corpus import sample_per_label
from starloom.llm.words import (
    as_binary,
    from_binary,
    rechunk_batches,
    sizes_to_offsets,
    run_starts,
    segment_sums,
)

UNDETERMINED = "und"

_LONGEST_GRAM = 3
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_CHUNK_BYTES = 1 << 18
_CALIBRATE_EVERY = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and FTRL hyperparameters.

    Training uses up to ``max_rows`` documents, roughly balanced across at most ``max_languages`` languages.
    ``alpha`` and ``beta`` set the per-weight learning rates; ``l1`` and ``l2`` are the regularisation strengths.
    """

    max_rows: int = 6000
    max_languages: int = 256
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01


class _CsrMatrix(NamedTuple):
    """Compressed sparse row matrix. Row ``r`` spans ``bounds[r]:bounds[r + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier.

    ``weights`` has one row per language. ``columns`` maps each feature to its weight column; most features
    map to a shared all-zero column.
    """

    languages: Sequence[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: _CsrMatrix) -> np.ndarray:
        """Compute temperature-scaled logits from n-gram counts, with a row per text and a column per language."""
        features, values, offsets = _tf_idf(counts, self.idf)
        columns = self.columns[features]
        dot_products = [
            segment_sums(values * weights[columns], offsets) for weights in self.weights
        ]
        return np.stack(dot_products, axis=1).astype(float) / self.temperature


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on a sample of ``labelled_df`` (``doc_id``, ``text``, ``lang``).

    Texts are not truncated, and the id is used only for sampling. Rows with nulls or no letters are skipped,
    and duplicate rows count once. Without any usable training rows, the model has no languages.
    """
    input_df = labelled_df.select("doc_id", "text", col("lang").alias("label"))
    # Safe to broadcast: the sample has at most ``max_rows`` ids.
    sampled_ids_df = broadcast(sample_per_label(input_df, "doc_id", config.max_rows))
    with_letters_df = input_df.join(sampled_ids_df, ["doc_id", "label"]).where(
        col("text").rlike(r"\p{L}")
    )
    sample_df = with_letters_df.select("draw", "label", "text").distinct()
    features_df = sample_df.mapInArrow(
        _featurize_examples, "draw double, label string, features binary, counts binary"
    )
    examples = (
        features_df.orderBy("draw", "label", "features")
        .limit(config.max_rows)
        .toArrow()
    )

    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(languages) > config.max_languages:
        raise ValueError(f"the labels name more than {config.max_languages} languages")
    features, offsets = from_binary(examples["features"], np.int32)
    counts = _CsrMatrix(
        features, from_binary(examples["counts"], np.float32)[0], offsets
    )
    idf = (
        1 + np.log((1 + len(labels)) / (1 + np.bincount(features, minlength=_FEATURES)))
    ).astype(np.float32)

    is_holdout = np.zeros(len(labels), bool)
    for language in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == language)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True
    dense_weights = _fit_ftrl(
        _tf_idf(counts, idf),
        labels,
        np.flatnonzero(~is_holdout),
        len(languages),
        config,
    )
    is_active = dense_weights.any(axis=1)
    weights = np.pad(dense_weights[is_active], ((1, 0), (0, 0))).T.copy()
    model = LanguageModel(
        languages.tolist(),
        idf,
        np.cumsum(is_active, dtype=np.int32) * is_active,
        weights,
    )
    if not is_holdout.any():
        return model
    return replace(
        model,
        temperature=_fit_temperature(
            model.logits(counts)[is_holdout], labels[is_holdout]
        ),
    )


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred`` and its probability ``score``. Predictions depend only on the text,
    which is not truncated. Texts that are null or have no letters get ``und`` with score 0, as do all texts
    if the model has no languages. Ties go to the language that sorts first. Duplicate rows and null ids are
    preserved, extra columns are ignored, and empty input yields an empty result.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text", _CHUNK_BYTES):
            predictions = np.full(len(chunk), UNDETERMINED, object)
            scores = np.zeros(len(chunk))
            if model.languages:
                counts, has_letters = _count_grams(chunk["text"])
                probabilities = _softmax(model.logits(counts))[has_letters]
                predictions[has_letters] = np.array(model.languages, object)[
                    probabilities.argmax(axis=1)
                ]
                scores[has_letters] = probabilities.max(axis=1)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": predictions, "score": scores}
            )

    texts_df = documents.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text", _CHUNK_BYTES):
        (features, counts, offsets), _ = _count_grams(chunk["text"])
        serialized = {
            "features": as_binary(features.astype(np.int32), offsets),
            "counts": as_binary(counts, offsets),
        }
        yield pa.record_batch(
            {"draw": chunk["draw"], "label": chunk["label"], **serialized}
        )


def _count_grams(texts: pa.Array) -> tuple[_CsrMatrix, np.ndarray]:
    """Return hashed n-gram counts per text and a mask of the texts that contain a letter.

    Texts are lowercased and non-letters are replaced with spaces before hashing.
    """
    lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
    # Pad each text with leading spaces so the previous text's last n-grams do not overlap it.
    padding = " " * (_LONGEST_GRAM - 1)
    code_points = np.frombuffer(
        padding.join(["", *lowercased, ""]).encode("utf-32-le"), np.uint32
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    char_map = np.zeros(unique_code_points[-1] + 1, np.uint32)
    char_map[unique_code_points] = [
        code if chr(code).isalpha() else 32 for code in unique_code_points.tolist()
    ]
    chars = char_map[code_points]

    sizes = [len(padding) + len(text) for text in lowercased]
    key_dtype = np.promote_types(
        np.min_scalar_type(len(sizes) << _FEATURE_BITS), np.uint32
    )
    row_keys = np.arange(len(sizes) + 1, dtype=key_dtype) << _FEATURE_BITS
    row_prefixes = np.repeat(row_keys[:-1], sizes)
    hashes = np.zeros(len(row_prefixes), np.uint32)
    keys = []
    for offset in range(_LONGEST_GRAM):
        hashes = (hashes + chars[offset : offset + len(row_prefixes)]) * np.uint32(
            0x9E3779B1
        )
        hashes ^= hashes >> 14
        keys.append(row_prefixes | hashes & (_FEATURES - 1))
    sorted_keys = np.concatenate(keys)
    sorted_keys.sort()
    starts = run_starts(sorted_keys)
    unique_keys = sorted_keys[starts]
    counts = np.diff(starts, append=len(sorted_keys)).astype(np.float32)
    ngrams = _CsrMatrix(
        (unique_keys & (_FEATURES - 1)).astype(np.int64),
        counts,
        np.searchsorted(unique_keys, row_keys),
    )
    return ngrams, np.logical_or.reduceat(chars != 32, sizes_to_offsets(sizes)[:-1])


def _tf_idf(counts: _CsrMatrix, idf: np.ndarray) -> _CsrMatrix:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(segment_sums(values * values, counts.bounds))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_ftrl(
    vectors: _CsrMatrix,
    labels: np.ndarray,
    train_indices: np.ndarray,
    num_classes: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the softmax loss with FTRL-Proximal and return one row of weights per feature."""
    z, grad_sq_sum = np.zeros((2, _FEATURES, num_classes), np.float32)

    def compute_weights(z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -config.l1, config.l1)
        return -soft_thresholded / (
            (config.beta + np.sqrt(grad_sq_sum)) / config.alpha + config.l2
        )

    for row in np.tile(train_indices, config.epochs):
        row_slice = slice(vectors.bounds[row], vectors.bounds[row + 1])
        features = vectors.features[row_slice]
        values = vectors.values[row_slice]
        old_z = z.take(features, axis=0)
        old_sq_sum = grad_sq_sum.take(features, axis=0)
        weights = compute_weights(old_z, old_sq_sum)
        errors = _softmax(values @ weights)
        errors[labels[row]] -= 1
        gradient = np.outer(values, errors)
        grad_sq_sum[features] = new_sq_sum = old_sq_sum + gradient**2
        z[features] = (
            old_z
            + gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / config.alpha * weights
        )
    return compute_weights(z, grad_sq_sum)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy.

    Label smoothing keeps a perfectly classified sample from driving the temperature to 0.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]
    temperatures = np.geomspace(0.02, 20, 200)
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])
