import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from planledger.llm import near_duplicates
from planledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_groups,
)
from planledger.llm.parity_sketches import JaccardSimilarity, build_parity_sketch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    ascii_lower,
    generate_words,
    split_words,
)
from tests.support.tables import to_multiset


def make_shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
    )


def brute_force_clusters(rows, similarity):
    shingle_sets = [
        (doc_id, make_shingles(text, similarity.shingle_words) - {()})
        for doc_id, text in rows
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    for (id_a, a), (id_b, b) in combinations(candidates, 2):
        if 100 * len(a & b) >= similarity.percent * len(a | b):
            min_id, max_id = sorted([component_ids[id_a], component_ids[id_b]])
            component_ids = {
                key: min_id if old_id == max_id else old_id
                for key, old_id in component_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def generate_near_duplicates(seed):
    """Generate text clusters, edit chains and templated texts with many pairs near the threshold."""
    rng = random.Random(seed)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = generate_words(
                rng, rng.randrange(2)
            )
        return words

    texts = []
    for size in (3, 8, 9, 14, 20, 35, 68, 130, 260):
        base = generate_words(rng, size)
        texts += [
            apply_random_edits(base, rng.randrange(2 + size // 30)) for _ in range(30)
        ]
        for _ in range(15):
            texts.append(base := apply_random_edits(base, 1 + size // 80))
    template = generate_words(rng, 60)
    texts += [template + generate_words(rng, rng.randrange(25)) for _ in range(80)]
    texts += [template] * 60 + [template[:size] for size in range(1, 60, 3)]
    rng.shuffle(texts)
    return [
        (n, " ".join(w).upper() if n % 2 else "\n".join(w)) for n, w in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "session, similarity, tile_shingles",
    [
        ("spark", JaccardSimilarity(), 2000),
        ("shuffling_spark", JaccardSimilarity(3, 55), 100_000),
    ],
)
def test_groups_match_brute_force_clusters(request, session, similarity, tile_shingles):
    long_text = generate_words(random.Random(0), 20_000)
    rows = [*EDGE_CASE_ROWS, *generate_near_duplicates(similarity.percent)]
    rows += [
        (900, " ".join(long_text)),
        (901, " ".join(long_text[:16_001])),
        (3, rows[40][1]),
    ]
    documents = make_documents(
        request.getfixturevalue(session), rows, "signature", "component_id"
    )
    actual = similarity_groups(documents, similarity, tile_shingles)
    assert to_multiset(actual) == brute_force_clusters(rows, similarity)


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows, class_ids = generate_near_duplicates(1), {}
    expected_membership = [
        (n, class_ids.setdefault(make_shingles(text, 5), n)) for n, text in rows
    ]
    similar_sets = (
        (a, b)
        for a, b in combinations(class_ids, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    )
    membership, pairs = find_similar_pairs(
        make_documents(spark, rows), tile_shingles=10_000
    )
    assert to_multiset(membership) == Counter(expected_membership)
    assert to_multiset(pairs) == Counter(
        (class_ids[a], class_ids[b]) for a, b in similar_sets
    )


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_at_threshold_share_more_signatures_than_either_can_prune(percent):
    similarity = JaccardSimilarity(percent=percent)
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 200), 1000, 1024, 1281]:
        hashes = rng.integers(1, 2**64, union_size, np.uint64)
        n_differing = union_size * (100 - percent) // 100
        for n_left_only in {0, n_differing // 2}:
            left, right = (
                hashes[: union_size - n_differing + n_left_only],
                hashes[n_left_only:],
            )
            left_bands = {
                band: (n_prunable, set(sigs))
                for band, n_prunable, sigs in similarity.signatures(left)
            }
            assert any(
                band in left_bands
                and len(left_bands[band][1] & set(sigs))
                > max(left_bands[band][0], n_prunable)
                for band, n_prunable, sigs in similarity.signatures(right)
            )
            assert (
                np.bitwise_count(
                    build_parity_sketch(left, 3) ^ build_parity_sketch(right, 3)
                ).sum()
                <= n_differing
            )


def test_near_duplicates_and_shared_passages_do_not_require_tiling(spark, monkeypatch):
    rng = random.Random(13)
    base = generate_words(rng, 80)
    passage = generate_words(rng, 80)
    rows = [(n, " ".join([*base, f"own{n}"])) for n in range(400)]
    rows += [
        (n, " ".join([*passage, f"own{n}", *generate_words(rng, 11)]))
        for n in range(400, 800)
    ]
    tiled_row_counts = []
    original_tiles = near_duplicates._tiles

    def spy_on_tiles(members, size):
        tiled_row_counts.append(members.count())
        return original_tiles(members, size)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    groups = to_multiset(similarity_groups(make_documents(spark, rows)), "component_id")
    assert groups == {(0,): 400} | {(n,): 1 for n in range(400, 800)}
    assert not sum(tiled_row_counts)


def test_keeps_one_row_per_group(spark):
    text = " ".join(generate_words(random.Random(14), 100))
    rows = [
        *EDGE_CASE_ROWS,
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (3, text.upper()),
    ]
    documents = make_documents(spark, rows, "word", "bits", "count", "component_id")
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert to_multiset(deduplicated, "doc_id") == {
        (n,): 1 for n in (-6, -5, -4, -3, -2, -1, 2)
    } | {(None,): 2}
