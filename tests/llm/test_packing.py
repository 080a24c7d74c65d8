"""Test histogram-based packing against per-piece best-fit decreasing and verify that tokens round-trip."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.packing import assemble_sequences, pack_documents, plan_runs
from tests.llm.texts import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns

CAPACITY = 64
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(prose(n, n % 45) for n in range(200)),
            "a " * 63,
            "a " * 64,
            *["tie"] * 150,
        ]
    )
]
ROWS += [(None, "no id"), (3, "one"), (3, "another text")]


def best_fit_decreasing(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            bin_index
            for bin_index, load in enumerate(loads)
            if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def validated_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@pytest.fixture(scope="module")
def pieces():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in ROWS
    ]
    return [
        (
            doc_id,
            start // CAPACITY,
            np.array(ids[start : start + CAPACITY], "<u4").tobytes(),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), CAPACITY)
    ]


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_runs(histogram, 30)
        for i in range(run.count)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert validated_bin_loads(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 30
    )


def test_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(
            plan_runs(
                {length: 10**12 // length + length for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_runs({9: 1}, 8)


def test_every_piece_is_packed_exactly_once(spark, many_tasks, pieces):
    packed_rows = (
        pack_documents(with_conflicting_columns(table(spark, ROWS)), CAPACITY)
        .drop("ids")
        .collect()
    )
    expected = (
        (doc_id, piece, piece * CAPACITY, len(ids) // 4, zlib.crc32(ids))
        for doc_id, piece, ids in pieces
    )
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    loads = validated_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert loads == best_fit_decreasing([row.length for row in packed_rows], CAPACITY)


def test_assembled_sequences_preserve_document_tokens(spark, pieces):
    sequences = assemble_sequences(
        pack_documents(table(spark, ROWS), CAPACITY)
    ).collect()
    unpacked_pieces = [
        (
            part.doc_id,
            part.piece,
            bytes(row.ids[4 * part.offset : 4 * (part.offset + part.length)]),
        )
        for row in sequences
        for part in row.parts
    ]
    assert Counter(unpacked_pieces) == Counter(pieces)
    assert max(len(row.ids) for row in sequences) == 4 * CAPACITY
