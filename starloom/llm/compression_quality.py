"""A quality classifier based on two Zstandard dictionaries, one trained on good text and one on bad.

A text compresses better with the dictionary of its own class. The per-byte difference between its two
compressed sizes is calibrated to a probability by an isotonic regression fitted with cross-validation.
Scoring is a single pass over the texts, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, length, lit

from starloom.llm.corpus import sample_per_label
from starloom.llm.words import rechunk_batches

_COMPRESSION_LEVEL = 3
# A dictionary only helps at the start of a stream, so the whole text is compressed in segments of about this size.
_SEGMENT_BYTES = 1024
# Smoothing term added to the text size in the denominator: a few bytes saved on a tiny text are weak evidence.
_PRIOR_BYTES = 64
_CHUNK_BYTES = 4 << 20
_FOLDS = 5


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries and the monotonic calibration curve that maps a size difference to a probability."""

    good: bytes
    bad: bytes
    knots: Sequence[float] = (0.0,)
    chances: Sequence[float] = (0.5,)

    def differences(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's bytes saved by the good dictionary relative to the bad one, per input byte."""
        compress_good = _build_compressor(self.good).compress
        compress_bad = _build_compressor(self.bad).compress
        bytes_saved = [
            sum(
                len(compress_bad(segment)) - len(compress_good(segment))
                for segment in _split_segments(text)
            )
            for text in texts
        ]
        return np.array(bytes_saved) / (
            np.array([len(text) for text in texts]) + _PRIOR_BYTES
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        return np.interp(self.differences(texts), self.knots, self.chances)


def fit_compression_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 64 << 20,
    dictionary_bytes: int = 64 << 10,
) -> CompressionModel:
    """Fit a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``), where 1 is good.

    The sample is limited to ``max_rows`` whole texts, half per label, and ``max_bytes`` in total. Calibration
    reweights it to the true class distribution. Rows without an ID or a label of 0 or 1 are dropped,
    duplicate rows count once, and a document with both labels counts for both. If either label has fewer than
    two texts, every text scores the smoothed share of good labels, or 0.5 if the sample is empty.
    """
    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).where("label IN (0, 1)")
    # Safe to broadcast: the sample has at most ``max_rows`` IDs.
    sampled_ids = broadcast(sample_per_label(valid_labels, "doc_id", max_rows))
    texts = documents.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    sort_cols = ["draw", "label", "text"]
    sampled_texts = (
        texts.where(length("text") <= max_bytes // 4)
        .join(sampled_ids, "doc_id")
        .distinct()
        .orderBy(*sort_cols)
    )
    cumulative_bytes = F.sum(length("text")).over(
        Window.partitionBy("label").orderBy(*sort_cols)
    )
    train_df = (
        sampled_texts.limit(max_rows)
        .withColumn("filled", cumulative_bytes)
        .where(col("filled") <= max_bytes // 2)
    )
    sample = sorted(train_df.select(*sort_cols, "weight").collect())
    sample_labels = np.array([row.label for row in sample], int)
    weights = np.array([row.weight for row in sample])
    return _cross_fit_model(
        np.array([bytes(row.text) for row in sample], object),
        sample_labels,
        weights,
        dictionary_bytes,
    )


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of being good, per row of ``documents`` (``doc_id``, ``text``).

    Scores depend only on the full text, so identical texts tie. Null text is treated as empty, with a size difference
    of 0. Duplicate rows and null IDs are preserved, extra columns are ignored, and empty input gives empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text", _CHUNK_BYTES):
            texts = chunk["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": model.scores(texts)}
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _cross_fit_model(
    texts: np.ndarray, labels: np.ndarray, weights: np.ndarray, dictionary_bytes: int
) -> CompressionModel:
    """Train dictionaries on all texts and calibrate the model on out-of-fold size differences."""

    def fit_subset(train_mask: np.ndarray | bool) -> CompressionModel:
        return CompressionModel(
            *(
                _train_dictionary(
                    texts[train_mask & (labels == label)], dictionary_bytes
                )
                for label in (1, 0)
            )
        )

    if np.bincount(labels, minlength=2).min() < 2:
        return CompressionModel(
            b"", b"", chances=((1 + weights @ labels) / (2 + weights.sum()),)
        )
    folds = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels)) % _FOLDS
    differences = np.zeros(len(texts))
    for fold in np.unique(folds):
        differences[folds == fold] = fit_subset(folds != fold).differences(
            texts[folds == fold]
        )
    knots, probabilities = _fit_isotonic_calibration(differences, labels, weights)
    return replace(fit_subset(True), knots=knots, chances=probabilities)


def _split_segments(text: bytes) -> list[bytes]:
    num_segments = -(-len(text) // _SEGMENT_BYTES)
    return [
        text[len(text) * i // num_segments : len(text) * (i + 1) // num_segments]
        for i in range(num_segments)
    ]


def _train_dictionary(texts: Sequence[bytes], dictionary_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there are too few samples."""
    segments = [segment for text in texts for segment in _split_segments(text)]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, segments, k=256, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(segments)[-dictionary_bytes:]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=compression_dict, write_dict_id=False
    )


def _fit_isotonic_calibration(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit a weighted isotonic regression by pooling adjacent violators; return each block's mean value and label.

    Labels are smoothed as in Platt scaling, so that no text scores exactly 0 or 1.
    """
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    )
    tie_groups = np.unique(values, return_inverse=True)[1]
    blocks: list[np.ndarray] = []
    for block in np.stack(
        [np.bincount(tie_groups, weights * term) for term in (1, values, targets)],
        axis=1,
    ):
        while blocks and blocks[-1][2] / blocks[-1][0] > block[2] / block[0] + 1e-9:
            block = block + blocks.pop()
        blocks.append(block)
    weight_sums, value_sums, target_sums = np.array(blocks).T
    return (value_sums / weight_sums).tolist(), (target_sums / weight_sums).tolist()
