"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from bidtally.llm.decontamination import FingerprintBloomFilter, find_contamination
from bidtally.llm.queries import contamination_report
from bidtally.session import clone_session
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    random_text,
    read_table_columns,
    table,
    ngrams,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_alphanumeric(text):
            for ngram in ngrams(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize_alphanumeric(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("gram", [2, 8, 13])
def test_matches_brute_force_on_varied_overlap_lengths_and_edge_cases(spark, gram):
    item_words = random_text(1, 40).split()
    items = [
        *[(1, " ".join(item_words))] * 2,
        (10, " ".join(item_words[20:35])),
        (2, "Red, green & BLUE"),
        (3, "solo"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, random_text(6, 12)),
        (7, "la " * 30),
        (8, random_text(8, 40, vocabulary=2)),
    ]
    texts = [
        f"{random_text(n, n % 5)} {' '.join(item_words[n % 25 : n % 25 + 10 + n % 7])} {random_text(-n, 3)}"
        for n in range(10, 70)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "red-GREEN-blue",
        "red green",
        "SOLO",
        random_text(6, 12),
        random_text(6, 11),
        "la " * 12,
        "la " * 500,
    ]
    texts += [
        f"solo {random_text(9, 19)}",
        f"solo {random_text(9, 20)}",
        random_text(3, 5000, vocabulary=2),
        random_text(1, 300_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "solo"),
        (None, "duo"),
        (500, "solo"),
        (500, "solo"),
        (500, "trio"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    benchmark_df = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    assert_same_rows(
        find_contamination(docs_df, benchmark_df, gram=gram).drop("spans"),
        brute_force_contamination(rows, items),
    )


def test_merges_overlapping_and_adjacent_matches_into_one_span(spark):
    benchmark_df = table(
        spark,
        [(1, random_text(1, 30)), (2, "red green"), (3, random_text(3, 13))],
        ITEMS_SCHEMA,
    )
    docs_df = table(
        spark, [(1, f"a b {random_text(1, 30)} red green c {random_text(3, 13)}")]
    )
    assert find_contamination(docs_df, benchmark_df).first().spans == [
        (2, 34),
        (35, 48),
    ]


def test_common_phrase_on_both_sides_does_not_cause_join_explosion(spark):
    """Comparing each document with each item that shares a fingerprint would take 900 million comparisons."""
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    phrase = random_text(1, 12)
    items = [(i, f"q{i} {phrase} a{i}") for i in range(30_000)]
    rows = [(i, f"x{i} {phrase} y{i}") for i in range(30_000)] + [
        (-1, f"z {phrase} a7")
    ]
    result_df = find_contamination(
        table(session, rows), table(session, items, ITEMS_SCHEMA)
    )
    assert_same_rows(result_df.drop("spans"), brute_force_contamination(rows, items))


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(0).integers(
        -(1 << 63), 1 << 63, (2, 500_000)
    )
    bloom_filter = FingerprintBloomFilter(
        spark.createDataFrame(pa.table({"fingerprint": members}))
    )
    assert bloom_filter.may_hold(members).all()
    assert bloom_filter.may_hold(non_members).mean() < 1e-4


def test_empty_benchmark_matches_nothing(spark):
    result_df = find_contamination(
        table(spark, [(1, random_text(1, 30))]), table(spark, [], ITEMS_SCHEMA)
    )
    assert_same_rows(result_df, [(1, 30, 0, [], [], False)])


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    docs = read_table_columns(sample_tables, "documents", "doc_id", "text")
    items = read_table_columns(sample_tables, "benchmark", "item_id", "text")
    expected = [
        (
            *row[:3],
            len(row[3]),
            sha256(",".join(sorted(map(str, row[3]))).encode()).hexdigest(),
            row[4],
        )
        for row in brute_force_contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(contamination_report(spark, sample_tables), expected)
