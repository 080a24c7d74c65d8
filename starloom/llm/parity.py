"""Task-local helpers for shingle sets and their parity sketches.

Each shingle toggles the sketch bit indexed by its hash. Shingles shared by two sets cancel out, so the
Hamming distance between two sketches is at most the size of the sets' symmetric difference, at any sketch
width. The join splits the full 2**64-bit sketch, stored sparsely, into segments; the prefilter for exact
comparison folds it to a few bits per shingle.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from starloom.llm.words import (
    positions_within,
    run_starts,
    span_hashes,
    split_words,
    word_hashes,
)

# Band b has 2**b segments and covers pairs whose smaller set has at most 2**b shingles.
_FIRST_BAND = 8


def shingle_sets(texts: pa.ChunkedArray, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = split_words(texts, lower=True)
    widths = np.minimum(words.counts, shingle_size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = np.repeat(words.bounds[:-1], counts) + positions_within(counts)
    hashes = span_hashes(word_hashes(words), starts, starts + np.repeat(widths, counts))
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts))[:-1])
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def bands_of(size: int, threshold: Fraction) -> list[tuple[int, int]]:
    """Return ``(band, maximum symmetric difference)`` for each size band in which a set can have a match."""
    if not size:
        return []
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_match_size = -(-size * numerator // denominator)
    first, last = (
        max((count - 1).bit_length(), _FIRST_BAND) for count in (min_match_size, size)
    )
    return [
        (band, min(size, 1 << band) * (denominator - numerator) // numerator)
        for band in range(first, last + 1)
    ]


def segment_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """Return a key for each non-empty sketch segment: the XOR of its set bit positions, salted with the band."""
    return np.bitwise_xor.reduceat(
        shingles, run_starts(shingles >> (64 - band))
    ) ^ _band_key(band)


def join_keys(
    segments: np.ndarray, counts: np.ndarray, band: int, max_distance: int
) -> np.ndarray:
    """Select a set's join keys by prefix filtering its segments on their corpus-wide ``counts``.

    Sketches of matching sets differ in at most ``max_distance`` segments. By the pigeonhole principle,
    their rarest common segment is among the ``max_distance + 1`` rarest of each. Segments that occur only
    once count toward this prefix but are not joined on, so most documents produce no join keys.
    Sets that might agree only on empty segments share one additional key.
    """
    shared_indices = np.flatnonzero(counts > 1)
    max_keys = max_distance + 1 - (len(segments) - len(shared_indices))
    if max_keys <= 0:
        return segments[:0]
    prefix_keys = segments[
        shared_indices[
            np.lexsort((segments[shared_indices], counts[shared_indices]))[:max_keys]
        ]
    ]
    return (
        prefix_keys
        if len(segments) > max_distance
        else np.append(prefix_keys, _band_key(band))
    )


def sketch_width(size: int) -> int:
    """Return a bit width that keeps a folded sketch's distance bound tight for sets of about ``size`` shingles."""
    return max(64, 1 << (4 * size).bit_length())


def folded_sketch(shingles: np.ndarray, width: int) -> np.ndarray:
    """Build a parity sketch of ``width`` bits, packed into 64-bit words."""
    toggle_counts = np.bincount(
        (shingles & np.uint64(width - 1)).view(np.int64), minlength=width
    )
    return np.packbits(toggle_counts.astype(np.uint8) & 1).view(np.uint64)


def may_be_similar(
    sketch: np.ndarray,
    size: int,
    candidate_sketches: np.ndarray,
    candidate_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the candidates that pass the size and Hamming distance filters against the given set."""
    distances = np.bitwise_count(candidate_sketches ^ sketch).sum(
        axis=-1, dtype=np.int64
    )
    return _meets_threshold(
        np.maximum(distances, np.abs(candidate_sizes - size)),
        candidate_sizes + size,
        threshold,
    )


def is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    """Check whether the Jaccard similarity of two non-empty sets is at least ``threshold``, using exact arithmetic."""
    total = len(left) + len(right)
    return _meets_threshold(
        total - 2 * len(np.intersect1d(left, right, assume_unique=True)),
        total,
        threshold,
    )


def _meets_threshold(
    difference: np.ndarray | int, total: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether the Jaccard similarity, ``(total - difference) / (total + difference)``, meets ``threshold``.

    ``total`` is the sum of the set sizes, and ``difference`` is the size of their symmetric difference.
    """
    return (total - difference) * threshold.denominator >= (
        total + difference
    ) * threshold.numerator


def _band_key(band: int) -> np.uint64:
    return np.uint64(band * 0x9E3779B97F4A7C15 % (1 << 64))
