"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
import tiktoken

from bidtally.llm.bpe import Vocabulary, decode, encode, encode_and_decode
from bidtally.llm.queries import load_default_vocabulary, token_report
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    random_text,
    read_table_columns,
    table,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def make_tiktoken_encoder(vocabulary):
    ranks = vocabulary.ranks
    pattern = vocabulary.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_round_trip(spark, rows, vocabulary):
    reference_encoder = make_tiktoken_encoder(vocabulary)
    docs_df = with_conflicting_columns(table(spark, rows))
    for decoded_df in (
        decode(encode(docs_df, vocabulary), vocabulary),
        encode_and_decode(docs_df, vocabulary),
    ):
        assert_same_rows(
            decoded_df,
            [
                (doc_id, reference_encoder(text or ""), (text or "").encode())
                for doc_id, text in rows
            ],
        )


def test_round_trips_edge_case_random_and_long_texts(spark, vocabulary):
    choices = random.Random(1).choices
    alphabet = [*"aaeeinst  '\n\t\r\x0b\x1c\x1f\x85  　.=-01é߷漢😀²Ⅷ́", "'ll", "the"]
    texts = ["".join(choices(alphabet, k=size)) for size in range(200)]
    texts += [
        "".join(choices("aeinst", k=size))
        for size in (*range(1, 140), 255, 256, 257, 20_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 30_001,
        "=" * 1000,
        " " * 5000 + "x",
        random_text(1, 400_000),
    ]
    assert_round_trip(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")], vocabulary
    )


def test_ties_merge_leftmost_and_whole_piece_tokens_skip_merging(spark):
    vocabulary = Vocabulary(
        BYTE_RANKS | {b"aa": 300, b"bc": 256, b"abc": 257, b"aaaa": 258, b"xyz": 400}
    )
    assert_round_trip(
        spark,
        list(enumerate(["aaa", "aaaaa", "aabc", "xyz", "xyzz", "a" * 301])),
        vocabulary,
    )


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [-1], [299], [301]]
    encoded_df = table(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = decode(encoded_df, Vocabulary(BYTE_RANKS | {b"aa": 300})).orderBy(
        "doc_id"
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_report_uses_one_python_worker_per_task(spark, sample_tables):
    assert (
        get_executed_plan(token_report(spark, sample_tables)).count("MapInArrow") == 1
    )


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_report_matches_reference_on_sample_data(spark, sample_tables, vocabulary):
    encoder = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in read_table_columns(
        sample_tables, "documents", "doc_id", "text"
    ):
        joined_ids = " ".join(map(str, tokens := encoder(text)))
        expected.append(
            (
                doc_id,
                len(tokens),
                sha256(joined_ids.encode()).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(token_report(spark, sample_tables), expected)
