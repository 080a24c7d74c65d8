"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import parity
from starloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    words,
)


def get_shingles(text, size=5):
    tokens = [word.encode().lower() for word in words(text)]
    return frozenset(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
        if tokens
    )


def brute_force_groups(rows, percent=75, size=5):
    shingle_sets = [(doc_id, get_shingles(text, size)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if component_ids[left_id] != component_ids[right_id] and 100 * len(
            left & right
        ) >= percent * len(left | right):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicates(seed):
    """Generate chain- and star-shaped clusters near the threshold and band boundaries, plus boilerplate-heavy texts."""
    rng, texts = random.Random(seed), []
    for length in (6, 12, 30, 90, 250, 270, 330, 520, 600):
        variants = [prose(length, length).split()]
        for _ in range(24):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 30)):
                edited[rng.randrange(len(edited))] = prose(rng.getrandbits(30), 1)
            variants.append(
                edited[: max(len(edited) - rng.choice([0, 0, 1, length // 6]), 1)]
            )
        texts += map(" ".join, variants)
    texts += [
        f"{prose(1000, 80)} {prose(2000 + n, rng.randint(5, 40))}" for n in range(120)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent, size", [(75, 5), (50, 9)])
def test_components_match_brute_force(spark, many_tasks, percent, size):
    rows = make_near_duplicates(percent)
    components_df = similarity_components(
        table(spark, rows), percent / 100, size, bucket_bytes=30_000, tile_shingles=5000
    )
    assert_rows_equal(components_df, brute_force_groups(rows, percent, size))


def test_finds_all_similar_pairs_of_representatives(spark):
    rows = make_near_duplicates(1)
    representatives = {get_shingles(text): doc_id for doc_id, text in reversed(rows)}
    similar_pairs = (
        pair
        for pair in combinations(representatives, 2)
        if 4 * len(pair[0] & pair[1]) >= 3 * len(pair[0] | pair[1])
    )
    pairs_df, membership_df = find_similar_pairs(table(spark, rows), tile_shingles=5000)
    assert_rows_equal(
        pairs_df, [sorted(map(representatives.get, pair)) for pair in similar_pairs]
    )
    duplicates = [
        (doc_id, representatives[get_shingles(text)])
        for doc_id, text in rows
        if doc_id not in representatives.values()
    ]
    assert_rows_equal(membership_df.where("doc_id <> representative"), duplicates)


def test_components_handle_edge_cases_and_exact_threshold(spark):
    base = prose(5, 104).split()
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, " ".join(base)),
        (51, " ".join(base[:79])),
        (52, " ".join(base[26:])),
    ]
    rows += [
        (None, " ".join(base)),
        (60, "twice"),
        (60, "twice"),
        (61, "TWO words"),
        (61, "other"),
        (62, "other"),
    ]
    expected = brute_force_groups(rows)
    assert {(51, 75, 50), (52, 74, 52), (None, 100, None), (62, 1, 4)} <= set(expected)
    assert_rows_equal(
        similarity_components(with_conflicting_columns(table(spark, rows))), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = prose(1, 200)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (8, "alone"),
        (9, None),
        (10, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    assert_rows_equal(deduplicated_df, with_conflicting_columns(table(spark, rows[2:])))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 2**32),
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([0, 6, 12]),
    st.integers(3, 10),
)
def test_similar_sets_share_join_key_and_pass_sketch_filter(
    seed, n_shared, split_ratio, skew_bits, threshold_tenths
):
    """``skew_bits`` forces all shingles into a few segments, which almost never happens with uniform hashes."""
    rng = np.random.default_rng(seed)
    threshold = Fraction(threshold_tenths, 10)
    hashes = rng.integers(
        1, 2 ** (64 - skew_bits), int(n_shared / threshold), np.uint64
    )
    n_left_only = int((len(hashes) - n_shared) * split_ratio)
    left, right = shingle_sets = np.sort(hashes[: n_left_only + n_shared]), np.sort(
        hashes[n_left_only:]
    )
    assert parity.is_similar(left, right, threshold)

    bands_per_set = [
        [(parity.segment_keys(s, b[0]), *b) for b in parity.bands_of(len(s), threshold)]
        for s in shingle_sets
    ]
    key_counts = Counter(
        key
        for bands in bands_per_set
        for segments, *_ in bands
        for key in segments.tolist()
    )

    def get_join_keys(segments, band, slack):
        counts = np.array([key_counts[key] + key % 3 for key in segments.tolist()])
        return parity.join_keys(segments, counts, band, slack).tolist()

    assert set.intersection(
        *(
            {key for entry in bands for key in get_join_keys(*entry)}
            for bands in bands_per_set
        )
    )
    left_sketch, right_sketch = (
        parity.folded_sketch(shingles, 256) for shingles in shingle_sets
    )
    assert parity.may_be_similar(
        left_sketch, len(left), right_sketch[None], np.array([len(right)]), threshold
    ).all()
