"""Batch subword tokenization using a ``tokenizers`` file, with a per-worker cache of encoded words."""

import json
import os
import re
from itertools import chain, compress
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from starloom.llm.words import Words, sizes_to_offsets, split_words, word_hashes

# The only pipeline known to encode words independently: it drops whitespace, and no step crosses a word boundary.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"

_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 1 << 23
_WORDS_PER_CALL = 256


class SharedTokenizer:
    """A tokenizer file's content for all tasks; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    Only the machine that submits the job needs the file. Its size doesn't depend on the data.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
        state = SimpleNamespace(
            definition=tokenizer_path.read_text(encoding="utf-8"), encoder=None
        )
        self._shared = spark.sparkContext.broadcast(state)

    def vocabulary_size(self) -> int:
        """Return the number of token ids in the vocabulary."""
        return Tokenizer.from_str(self._shared.value.definition).get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run ``SubwordEncoder.encode`` inside a task.

        A Python worker keeps its copy of a broadcast for as long as its tasks need it. The encoder is stored
        on that copy, so later tasks reuse it with a warm cache. Results do not depend on this reuse.
        """
        state = self._shared.value
        state.encoder = state.encoder or SubwordEncoder(state.definition)
        return state.encoder.encode(texts)


class SubwordEncoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer encodes words independently, their ids are stored in a fixed-size, direct-mapped
    cache. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(self._tokenizer)
        if self._wordwise:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(_WORD_END)
                ]
            ] = True
            self._bare = Tokenizer(self._tokenizer.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), byte_level]
            )
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Null texts have no tokens."""
        if not self._wordwise:
            ids, sizes = self._encode_apart(texts.fill_null("").to_pylist())
            return ids, sizes_to_offsets(sizes)
        if len(self._ids) > _CACHE_IDS:
            self._forget()
        words = _split_trailing_punctuation(split_words(texts))
        codes, keys = pd.factorize(word_hashes(words))
        slots = (keys % _CACHE_SLOTS).view(np.int64)
        entries = self._cache[slots]
        misses = np.flatnonzero(entries["key"] != keys)
        representatives = np.empty(len(keys), np.int64)
        representatives[codes] = np.arange(len(codes))
        spans = zip(
            words.starts[representatives[misses]].tolist(),
            words.ends[representatives[misses]].tolist(),
        )
        uncached_words = [
            words.data[start:end].decode(errors="replace") for start, end in spans
        ]
        is_alpha = np.fromiter(
            map(str.isalpha, uncached_words), bool, len(uncached_words)
        )
        for mask, encode in (
            (is_alpha, self._encode_together),
            (~is_alpha, self._encode_apart),
        ):
            ids, sizes = encode(list(compress(uncached_words, mask.tolist())))
            entries["start"][misses[mask]] = (
                len(self._ids) + sizes_to_offsets(sizes)[:-1]
            )
            entries["size"][misses[mask]] = sizes
            self._ids = np.concatenate([self._ids, ids])
        entries["key"] = keys
        self._cache[slots[misses]] = entries[misses]

        sizes = entries["size"][codes]
        offsets = sizes_to_offsets(sizes)
        indices = np.repeat(entries["start"][codes] - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        return self._ids[indices], offsets[words.bounds]

    def _forget(self) -> None:
        self._cache = np.zeros(
            _CACHE_SLOTS, [("key", np.uint64), ("start", np.int32), ("size", np.int32)]
        )
        self._ids = np.empty(0, np.uint32)

    def _encode_apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the concatenated ids and the token count per text."""
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words like ``_encode_apart``, but batch the calls and split on end-of-word tokens."""
        results = [self._encode_apart([])]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._encode_letters(" ".join(batch))
            sizes = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
            # Normalisation decomposes a few letters into a letter and a combining mark, which splits the word.
            results.append(
                (ids, sizes) if len(sizes) == len(batch) else self._encode_apart(batch)
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _encode_letters(self, text: str) -> np.ndarray:
        """Encode letters and spaces. Latin-1 text only needs lowercasing and splitting, so skips the costly regexes."""
        tokenizer, text = (
            (self._tokenizer, text)
            if re.search(r"[^\x00-\xff]", text)
            else (self._bare, text.lower())
        )
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )


def _split_trailing_punctuation(words: Words) -> Words:
    """Split a trailing comma or full stop after a Latin letter into a separate word, matching the tokenizer."""
    byte_values = np.frombuffer(words.data, np.uint8)
    last_byte = byte_values[words.ends - 1]
    punctuated = np.flatnonzero((last_byte == ord(".")) | (last_byte == ord(",")))
    lead_byte = byte_values[words.ends[punctuated] - 3]
    prev_byte = byte_values[words.ends[punctuated] - 2]
    # 0xC3 is the UTF-8 lead byte for accented Latin letters, but also for the multiplication and division signs.
    is_accented = (lead_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    split_indices = punctuated[
        is_accented | (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    ]
    split_offsets = words.ends[split_indices] - 1
    starts = np.insert(words.starts, split_indices + 1, split_offsets)
    ends = np.insert(words.ends, split_indices, split_offsets)
    return Words(
        words.data,
        starts,
        ends,
        words.bounds + np.searchsorted(split_indices, words.bounds),
    )


def _is_wordwise(tokenizer: Tokenizer) -> bool:
    normalizer, pretokenizer = (
        json.loads(step.__getstate__()) if step is not None else {}
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    )
    return (
        normalizer.get("normalizers") == _WORDWISE_NORMALIZERS
        and pretokenizer.get("pretokenizers") == _WORDWISE_PRETOKENIZERS
        and getattr(tokenizer.model, "end_of_word_suffix", None) == _WORD_END
        and all(
            re.fullmatch(r"<\|\w+\|>", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def append_end_token(
    ids: np.ndarray, bounds: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text and return the updated ids and bounds."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
