"""Tests for substring deduplication, the suffix array and the FM-index, checked against brute force."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidtally.llm.arrays import iter_chunks_by_key
from bidtally.llm.queries import repeated_substring_report
from bidtally.llm.substrings import remove_repeated_substrings
from bidtally.llm.suffixes import FmIndex, build_suffix_array
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    random_text,
    read_table_columns,
    table,
    ngrams,
    with_conflicting_columns,
)

PASSAGES = st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=8)


def brute_force_repeated_substrings(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = split_on_whitespace(text), set()
        for start, ngram in enumerate(ngrams(words, window)):
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return results


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1 << 20]), min_size=1, max_size=90),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_and_grouped_up_to_depth(symbols, depth):
    suffix_array, groups = build_suffix_array(np.array(symbols), depth)
    prefixes = [tuple(symbols[start : start + depth]) for start in suffix_array]
    assert prefixes == sorted(prefixes)
    assert list(groups) == [sorted(set(prefixes)).index(prefix) for prefix in prefixes]


@settings(deadline=None)
@given(PASSAGES)
def test_matching_statistics_equal_longest_earlier_match_lengths(passages):
    stream = bytes(symbol for passage in passages for symbol in [*passage, 0])

    def longest_match_length(end):
        suffixes = (stream[end - size : end] for size in range(1, end + 1))
        return max(
            (
                len(suffix)
                for suffix in suffixes
                if 0 not in suffix and stream.find(suffix) < end - len(suffix)
            ),
            default=0,
        )

    symbols = np.array(list(stream))
    ends = np.arange(1, len(stream) + 1)
    index = FmIndex(symbols, max(map(len, passages)) + 1)
    assert list(index.matching_statistics(symbols, ends)) == list(
        map(longest_match_length, ends)
    )


def test_chunks_are_bounded_and_never_split_a_key():
    batch = pa.record_batch(
        {"key": [i // 7 for i in range(700)], "text": ["0123456789"] * 700}
    )
    chunks = [
        chunk["key"].to_pylist()
        for chunk in iter_chunks_by_key([batch[:333], batch[333:]], "key", "text", 400)
    ]
    assert sum(chunks, []) == batch["key"].to_pylist()
    assert all(len(chunk) % 7 == 0 and len(chunk) <= 56 for chunk in chunks)


@pytest.mark.parametrize(
    ("window", "gram", "split_above"), [(20, 6, 1024), (20, 6, 2), (5, 2, 3), (1, 6, 4)]
)
def test_matches_brute_force_on_overlapping_duplicate_and_periodic_texts(
    spark, window, gram, split_above
):
    shared_words = random_text(0, 70).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 400,
        "a " * 20,
        "b " * 21,
        "c d e " * 90,
        "c d e " * 7,
        f"{random_text(1, 30)}\n" * 2,
    ]
    texts += [
        f"{random_text(n, n % 9)} {' '.join(shared_words[n % 30 : n % 30 + 15 + n % 11])} {random_text(-n, 5)}"
        for n in range(80)
    ]
    texts += [random_text(2, 60)] * 12 + [
        random_text(n, 200, vocabulary=2) for n in range(10)
    ]
    rows = [((i * 37) % 211 - 100, text) for i, text in enumerate(texts)]
    docs_df = with_conflicting_columns(table(spark, rows)).repartition(5)
    assert_same_rows(
        remove_repeated_substrings(docs_df, window, gram, split_above),
        brute_force_repeated_substrings(rows, window),
    )


def test_handles_very_long_text(spark):
    rows = [
        (1, f"{random_text(1, 150_000)} {random_text(1, 1000)} {'ha ' * 100_000}"),
        (2, random_text(1, 100_000)),
    ]
    assert_same_rows(
        remove_repeated_substrings(table(spark, rows)),
        brute_force_repeated_substrings(rows, 20),
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text = random_text(1, 25)
    docs_df = table(
        spark, [(None, text), (1, text), (1, text), (2, text), (2, "short")]
    )
    expected = [
        (None, 25, 0, text),
        (1, 25, 0, text),
        (1, 25, 0, text),
        (2, 25, 25, ""),
        (2, 1, 1, ""),
    ]
    assert_same_rows(remove_repeated_substrings(docs_df), expected)


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    expected = brute_force_repeated_substrings(
        read_table_columns(sample_tables, "documents", "doc_id", "text"), 20
    )
    assert any(n_removed for _, _, n_removed, _ in expected)
    expected_hashed = [
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_same_rows(repeated_substring_report(spark, sample_tables), expected_hashed)
