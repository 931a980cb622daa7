"""Tests for SimHash clustering and vantage-point trees, checked against an all-pairs comparison."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
import xxhash

from bidtally.llm.queries import near_duplicate_report
from bidtally.llm.simhash import (
    VantagePointTree,
    label_connected_components,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    split_on_whitespace,
    random_text,
    read_table_columns,
    table,
    ngrams,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = ngrams(words, min(3, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(rows, max_distance=2):
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    doc_ids = np.array([doc_id for doc_id, _ in rows])
    components = doc_ids
    while (
        components
        != (propagated := np.where(is_close, components, doc_ids.max()).min(axis=1))
    ).any():
        components = propagated
    return list(
        zip(doc_ids.tolist(), fingerprints.view(np.int64).tolist(), components.tolist())
    )


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_tree_finds_exact_pairs_within_radius_and_prunes_leaves(reach):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.integers(0, 1 << 64, 300, np.uint64), 10)
    for _ in range(2):
        points ^= np.uint64(1) << rng.integers(0, 64, len(points), np.uint64)
    tree = VantagePointTree(points.view(np.int64), 8)
    expected = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= reach)
    assert (
        sorted(np.hstack(list(tree.pairs(tree.points, reach))).T.tolist())
        == expected.tolist()
    )
    assert len(tree.leaves(tree.points, 2)[0]) < 0.1 * len(points) * len(
        tree.leaf_starts
    )


@pytest.mark.parametrize("reach", [1, 2, 3, 4])
def test_deep_probe_reaches_all_neighbors_with_differing_bits_in_free_mask(reach):
    rng = np.random.default_rng(2)
    tree = VantagePointTree(
        rng.integers(0, 1 << 64, 1 << 16, np.uint64).view(np.int64), 1
    )
    for query in tree.points[:20]:
        flip_masks = np.bitwise_or.reduce(1 << rng.integers(0, 64, (reach, 5000)))
        probes, neighbor_probes = tree.leaves(np.array([query]), reach), tree.leaves(
            query ^ flip_masks, 0
        )
        free_bits_by_leaf = dict(zip(probes.leaves, probes.free))
        assert not any(
            mask & ~free_bits_by_leaf[leaf]
            for mask, leaf in zip(
                flip_masks[neighbor_probes.queries], neighbor_probes.leaves
            )
        )


def test_probe_without_free_bits_visits_one_leaf():
    tree = VantagePointTree(np.random.default_rng(3).integers(0, 1 << 63, 4096), 1)
    assert len(tree.leaves(tree.points, 2, free=0).leaves) == len(tree.points)


@pytest.mark.parametrize("max_distance", [2, 4])
def test_clusters_transitive_near_duplicates_across_shards(spark, max_distance):
    texts = [
        random_text(seed, 120 + n_extra_words)
        for seed in range(150)
        for n_extra_words in range(10)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        *[random_text(1, 120).upper()] * 700,
        random_text(999, 200_000),
    ]
    rows = [((i * 7919) % 10_007 - 5000, text) for i, text in enumerate(texts)]
    docs_df = with_conflicting_columns(table(spark, rows))
    assert_same_rows(
        find_near_duplicate_groups(docs_df, max_distance=max_distance),
        brute_force_clusters(rows, max_distance),
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = table(
        spark, [(None, "a b"), (None, "alone"), (3, "a b"), (3, "a b"), (2, "A  B")]
    )
    groups_df = find_near_duplicate_groups(docs_df).drop("fingerprint")
    assert_same_rows(groups_df, [(None, None), (None, None), (3, 2), (3, 2), (2, 2)])


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    expected = brute_force_clusters(
        read_table_columns(sample_tables, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint % (1 << 64):016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert_same_rows(near_duplicate_report(spark, sample_tables), expected_hex)


def test_clusters_dense_shard_without_materializing_all_pairs():
    """Cluster two hypercubes of near-duplicates and one outlier. Their 3.5 million close pairs alone would take 55 MB."""
    hypercube = np.arange(1 << 14)
    tree = VantagePointTree(np.concatenate([hypercube, ~hypercube, [0xFFFF << 24]]), 16)
    tracemalloc.start()
    labels = label_connected_components(len(tree.points), tree.pairs(tree.points, 2))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert labels.tolist() == [0] * len(hypercube) + [len(hypercube)] * len(
        hypercube
    ) + [2 * len(hypercube)]
    assert peak_bytes < 48e6
