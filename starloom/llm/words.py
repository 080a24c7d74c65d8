"""Vectorised word splitting and 64-bit hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# Odd multipliers from the SplitMix64 generator.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace. Null texts have no words, and ``lower`` lowercases only A-Z."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    # Pad with trailing spaces so ``word_hashes`` can safely read eight bytes from any word.
    data = b" ".join([b"", *encoded, b" " * 8])
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == 32) | (byte_values - np.uint8(9) <= 4)
    transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = transitions[::2] + 1
    ends = transitions[1::2] + 1
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in encoded])
    )
    return Words(data.lower() if lower else data, starts, ends, bounds)


def word_hashes(words: Words) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    blocks = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    lengths = words.ends - words.starts
    hashes = mix_hash(blocks[words.starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    offsets = 8 * (positions_within(n_tail_blocks) + 1)
    tail_blocks = blocks[np.repeat(words.starts[long_words], n_tail_blocks) + offsets]
    tail_blocks &= _BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_words], n_tail_blocks) - offsets, 8)
    ]
    hashes[long_words] += segment_sums(
        mix_hash(mix_hash(tail_blocks) + offsets.view(np.uint64)),
        sizes_to_offsets(n_tail_blocks),
    )
    return mix_hash(hashes)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, variant: int = 0
) -> np.ndarray:
    """Compute a polynomial rolling hash of each span ``hashes[start:stop]``. Variants 0, 1 and 2 are independent."""
    base = _MULTIPLIERS[variant]
    powers, inverses = (
        np.full(len(hashes), factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = sizes_to_offsets(hashes * powers, np.uint64)
    return mix_hash((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts])


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[2]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(
    sizes: np.ndarray | list[int], dtype: type = np.int64
) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, dtype)
    np.cumsum(sizes, dtype=dtype, out=offsets[1:])
    return offsets


def positions_within(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated ranges ``0 .. size - 1`` for each segment size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment ``values[bounds[i]:bounds[i + 1]]``. Empty segments sum to 0."""
    non_empty = bounds[1:] > bounds[:-1]
    non_empty_sums = np.add.reduceat(values, bounds[:-1][non_empty])
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each segment of ``values`` as one element of an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    binary_array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``as_binary`` back into values and bounds."""
    segments = binary_array.to_pylist()
    values = np.frombuffer(b"".join(segments), dtype)
    return (
        values,
        sizes_to_offsets([len(segment) for segment in segments]) // values.itemsize,
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` of data in ``column`` to limit a task's memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(sizes_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
