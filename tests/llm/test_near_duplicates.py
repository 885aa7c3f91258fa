"""Tests that near-duplicate groups match the connected components of an all-pairs comparison."""

import pickle
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.llm import tiles
from dewline.llm.minhash import CirculantMinHash, parity_bitmap
from dewline.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tests.build import table
from tests.compare import values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, words

BIGRAM_MINHASH = CirculantMinHash(shingle_words=2)


def get_shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def find_similar_pairs(texts, size):
    shingle_sets = enumerate(get_shingles(text, size) for text in texts)
    return [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 5 * len(a & b) >= 4 * len(a | b)
    ]


def brute_force_near_duplicates(texts, size):
    roots = list(range(len(texts)))
    for pair in find_similar_pairs(texts, size):
        min_root, max_root = sorted(roots[i] for i in pair)
        roots = [min_root if root == max_root else root for root in roots]
    return [
        (i, len(get_shingles(texts[i], size)), root, i == root)
        for i, root in enumerate(roots)
    ]


def make_text_variants(seed, length, n_variants, max_edits):
    """Yield variants of one text that match each other directly, transitively or not at all."""
    rng = random.Random(seed)
    for variant_id in range(n_variants):
        variant = words(seed, length)
        for position in rng.sample(range(length), rng.randint(1, max_edits)):
            variant[position] = f"edit{variant_id}"
        yield " ".join(variant[rng.randint(0, 4) :])


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(universe_bits=10)
    initial_permutation, shifts = minhash._permutations
    assert sorted(initial_permutation) == sorted(shifts[:, 0]) == list(range(1024))
    (shingles,) = minhash.shingle_sets([" ".join(words(1, 600)).encode()])
    positions = initial_permutation[shingles >> 54]
    expected = [
        np.roll(shifts[:, 0], -k)[positions].min() for k in range(6 * minhash.bands)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    rng, matches = np.random.default_rng(0), []
    for _ in range(300):
        shingles = rng.integers(2**64, size=100, dtype=np.uint64)
        matches.append(
            BIGRAM_MINHASH.signature(shingles[:90])
            == BIGRAM_MINHASH.signature(shingles[10:])
        )
    band_matches = np.reshape(matches, (300, -1, 6)).all(axis=2)
    assert np.mean(matches) == pytest.approx(0.8, abs=0.01)
    assert band_matches.mean() == pytest.approx(0.8**6, abs=0.02)
    assert band_matches.any(axis=1).all()


@pytest.mark.parametrize(
    ("size", "most_edits", "block_size"), [(2, 7, 6), (5, 3, 1024)]
)
def test_duplicate_groups_match_brute_force(size, most_edits, block_size):
    chain_words = words("chain", 260)
    texts = [
        *make_text_variants(1, 70, 90, most_edits),
        *make_text_variants(2, 133, 30, 2 * most_edits),
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)]
    texts += [*texts[:20], texts[0].upper(), "X", "ab " * 9]
    # A Jaccard similarity of 8/10 just meets the threshold; 7/9 does not.
    texts += [
        " ".join(f"{n}w{i}" for i in range(size + n - trim))
        for n in (9, 8)
        for trim in (0, 2)
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_duplicate_groups(
        documents(texts), CirculantMinHash(size), block_size
    )
    assert values(groups_df) == brute_force_near_duplicates(texts, size)


def test_tiles_cover_skewed_bucket_and_skip_pairs_within_largest_component():
    texts = list(make_text_variants(3, 70, 60, 6))
    shingle_sets = BIGRAM_MINHASH.shingle_sets([text.encode() for text in texts])
    members_df = table(
        "bucket bigint, n bigint, node bigint, root bigint, n_shingles bigint, parity binary",
        [
            (7, 60, i, min(i, 20), len(shingles), parity_bitmap(shingles))
            for i, shingles in enumerate(shingle_sets)
        ],
    )
    members_df = members_df.coalesce(2).withColumn("is_remote", F.col("node") < 8)
    candidate_pairs = set(
        values(tiles.bridging_pairs(members_df, BIGRAM_MINHASH, block_size=5))
    )
    assert (
        candidate_pairs
        >= {(a, b) for a, b in find_similar_pairs(texts, 2) if a < 20 and b >= 8}
        != set()
    )
    assert all(node < 20 for node, _ in candidate_pairs)
    assert (
        0
        < tiles.spanning_pairs(members_df, BIGRAM_MINHASH, block_size=100).count()
        < 60
    )


def test_shared_boilerplate_does_not_inflate_candidate_search(monkeypatch):
    component_counts = []
    original_bridging_pairs = tiles.bridging_pairs

    def spy_bridging_pairs(members_df, *args):
        central_by_bucket = members_df.filter("NOT is_remote").groupBy("bucket")
        component_counts.extend(values(central_by_bucket.agg(F.count_distinct("root"))))
        return original_bridging_pairs(members_df, *args)

    monkeypatch.setattr(tiles, "bridging_pairs", spy_bridging_pairs)
    # With 100 shared words, 30 unique words prevent any match; 15 match only the passage itself.
    unique_word_counts = {"linked": [30] * 80 + [15] * 20 + [0], "unlinked": [15] * 100}
    texts = [
        " ".join(words(passage, 100) + [f"{passage}{i}w{j}" for j in range(count)])
        for passage, counts in unique_word_counts.items()
        for i, count in enumerate(counts)
    ]
    assert values(
        find_duplicate_groups(documents(texts), BIGRAM_MINHASH, 8)
    ) == brute_force_near_duplicates(texts, 2)
    assert max(n_components for _, n_components in component_counts) <= 9


def test_keeps_one_row_per_group_with_null_or_duplicate_ids():
    text_a, text_b, text_c = (" ".join(words(seed, 100)) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (6, text_a + " more"),
        (None, text_a),
        (5, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (7, None), (7, None), (8, "")]
    deduplicated_df = drop_near_duplicates(documents(rows))
    expected_df = documents(
        [(5, text_a), (5, text_b), (None, text_c), (7, None), (7, None), (8, "")]
    )
    assert deduplicated_df.columns == expected_df.columns
    assert values(deduplicated_df) == values(expected_df)


def test_handles_empty_input():
    assert find_duplicate_groups(documents([])).isEmpty()


def test_pickled_minhash_excludes_cached_permutations():
    minhash = CirculantMinHash(universe_bits=10)
    shingles = np.arange(9, dtype=np.uint64) << 60
    signature = minhash.signature(shingles)
    serialized = pickle.dumps(minhash)
    assert len(serialized) < 1000
    assert list(pickle.loads(serialized).signature(shingles)) == list(signature)
