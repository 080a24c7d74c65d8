"""Splitting, hashing and tokenizing inside a task."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import subwords
from starloom.llm.words import rechunk_batches, span_hashes, split_words, word_hashes
from tests.llm.texts import EDGE_CASE_TEXTS, prose, words


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("ab\x00é \t\n\x1c", max_size=40)
        | st.text("ab", max_size=30)
    )
)
def test_words_are_split_and_hashed_like_their_strings(texts):
    found = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words(text)]
    assert [
        found.data[start:end].decode() for start, end in zip(found.starts, found.ends)
    ] == expected
    assert found.counts.tolist() == [len(words(text)) for text in texts]
    hashes = word_hashes(found).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_a_span_hash_depends_on_words_and_order_but_not_on_place():
    hashes = word_hashes(split_words(pa.array(["a b c x a b c b a"])))
    first, again, reversed_, shorter = span_hashes(
        hashes, np.array([0, 4, 6, 0]), np.array([3, 7, 9, 2])
    )
    assert first == again and len({first, reversed_, shorter}) == 3


def test_chunks_keep_every_row():
    batch = pa.record_batch({"text": [None, "a" * 50, "", "b" * 7, "c" * 7]})
    chunks = list(rechunk_batches([batch, batch.slice(0, 0)], "text", 10))
    assert len(chunks) > 1 and pa.Table.from_batches(chunks) == pa.Table.from_batches(
        [batch]
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_equals_the_tokenizer(file, monkeypatch):
    monkeypatch.setattr(subwords, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(subwords, "_CACHE_IDS", 2000)
    definition = Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    encoder = subwords.SubwordEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    stops = [
        "end. and, a.. it's, e.g. , x'. É. ×. ÷, 1.",
        "a.",
        "",
        ".",
        "<|ENDOFTEXT|> <|endoftext|>.",
    ]
    latin = prose(2, 500, "".join(filter(str.isalpha, map(chr, range(256)))))
    for texts in (
        [prose(1, 200)],
        [prose(1, 700), latin],
        EDGE_CASE_TEXTS,
        [None],
        stops,
        EDGE_CASE_TEXTS[::-1],
    ):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected
