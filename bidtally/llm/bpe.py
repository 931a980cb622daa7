"""Byte-level BPE encoding and decoding with a given vocabulary.

Each text is pre-tokenized into pieces, and each piece starts as one token per byte. A segment tree over the byte
positions keeps the leftmost lowest-rank pair at its root. Merging that pair updates three leaves, located through a
doubly linked list of the remaining tokens, so a piece of n bytes takes O(n log n) time. Merging is vectorized across
the distinct pieces of a batch, with one tree per matrix row. There is no shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from bidtally.llm.arrays import (
    CHUNK_SIZE,
    Batches,
    iter_chunks,
    counts_to_offsets,
    concat_ranges,
)

# Pre-tokenization regex for the 50k byte-level vocabularies: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer pieces are too rare to benefit from vectorization, so they are merged one at a time.
MAX_MATRIX_WIDTH = 128

# Sentinel for an empty token slot, also used as the rank of a pair that cannot be merged.
NO_TOKEN = (1 << 31) - 1

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. A token's merge rank is also its ID."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for every byte, but has none for {missing[0]}"
            )
        self.ranks, self.pattern = ranks, pattern
        self.byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        merges = {
            ranks[token[:split_index]] << 32 | ranks[token[split_index:]]: rank
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        }
        self.pairs = pd.Index(merges, dtype=np.int64)
        self.pair_ranks = np.array([*merges.values(), NO_TOKEN])

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a file on the driver with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or ``NO_TOKEN`` if the pair cannot be merged."""
        return self.pair_ranks[
            self.pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``token_ids``. Special tokens are encoded as ordinary text.

    Produces one output row per input row, even for null or duplicate IDs. Null or empty text yields no tokens.
    Other columns are ignored.
    """
    return _select_texts(docs_df).mapInArrow(
        partial(_encode_batches, vocabulary=vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token IDs to bytes, returning ``doc_id``, ``token_ids`` and ``decoded``.

    ``decoded`` is null if ``token_ids`` is null or contains a null or out-of-vocabulary ID.
    """
    token_ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(token_ids AS array<int>) AS token_ids"
    )
    return token_ids_df.mapInArrow(
        partial(_decode_batches, tokens=vocabulary.tokens), _DECODED_SCHEMA
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` followed by ``decode``, using one Python worker per task instead of two."""

    def round_trip(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _decode_batches(_encode_batches(batches, vocabulary), vocabulary.tokens)

    return _select_texts(docs_df).mapInArrow(round_trip, _DECODED_SCHEMA)


def _select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def _encode_batches(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    pre_tokenize = regex.compile(vocabulary.pattern).findall
    for chunk in iter_chunks(batches, "text"):
        pieces = [
            pre_tokenize(text, concurrent=False) for text in chunk["text"].to_pylist()
        ]
        doc_offsets = counts_to_offsets([len(doc_pieces) for doc_pieces in pieces])
        pieces = pa.array(
            list(chain.from_iterable(pieces)), pa.binary()
        ).dictionary_encode()
        piece_tokens = _encode_pieces(pieces.dictionary, vocabulary).take(
            pieces.indices
        )
        token_ids = pa.ListArray.from_arrays(
            piece_tokens.offsets.take(doc_offsets), piece_tokens.values
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": token_ids})


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token IDs of each piece.

    ``tokens`` has one slot per byte, and each merged token is stored in the slot of its first byte.
    """
    texts = pieces.to_numpy(zero_copy_only=False)
    lengths = pc.binary_length(pieces).to_numpy()
    offsets = counts_to_offsets(lengths)
    tokens = vocabulary.byte_tokens[np.frombuffer(b"".join(texts), np.uint8)]
    starts = offsets[:-1]

    exact_match_ids = np.array(
        [vocabulary.ranks.get(text, NO_TOKEN) for text in texts], np.int64
    )
    is_single_token = exact_match_ids != NO_TOKEN
    tokens[np.repeat(is_single_token, lengths)] = NO_TOKEN
    tokens[starts[is_single_token]] = exact_match_ids[is_single_token]

    widths = np.where(is_single_token, 0, 1 << np.frexp(lengths - 1)[1])
    for width in np.unique(widths[(widths > 1) & (widths <= MAX_MATRIX_WIDTH)]):
        in_bucket = widths == width
        slots = concat_ranges(starts[in_bucket], lengths[in_bucket])
        mask = np.arange(width + 1) < lengths[in_bucket, None]
        matrix = np.full(mask.shape, NO_TOKEN)
        matrix[mask] = tokens[slots]
        tokens[slots] = _merge_rows(matrix, vocabulary)[mask]
    for index in np.flatnonzero(widths > MAX_MATRIX_WIDTH):
        tokens[offsets[index] : offsets[index + 1]] = _merge_long_piece(
            texts[index], vocabulary.ranks
        )

    has_token = tokens != NO_TOKEN
    return pa.ListArray.from_arrays(
        counts_to_offsets(has_token)[offsets], tokens[has_token].astype(np.int32)
    )


def _merge_rows(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges in place to a matrix with one piece per row.

    The matrix must have a power-of-two number of columns plus one trailing padding column. Each segment tree leaf
    stores ``rank * width + position`` for the pair starting at that position.
    """
    num_rows, width = len(tokens), tokens.shape[1] - 1
    prev_pos, next_pos = (
        np.tile(np.arange(width + 1, dtype=np.int16) + step, (num_rows, 1))
        for step in (-1, 1)
    )
    trees = np.empty((num_rows, 2 * width), np.int64)
    trees[:, width:] = vocabulary.merged(
        tokens[:, :-1], tokens[:, 1:]
    ) * width + np.arange(width)
    for node in range(width - 1, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

    rows = np.arange(num_rows)
    flat_trees = trees.ravel()
    while len(rows := rows[trees[rows, 1] < NO_TOKEN * width]):
        token, left = np.divmod(trees[rows, 1], width)
        right = next_pos[rows, left]
        successor = next_pos[rows, right]
        tokens[rows, left], tokens[rows, right] = token, NO_TOKEN
        next_pos[rows, left], prev_pos[rows, successor] = successor, left

        changed_pos = np.stack([np.maximum(prev_pos[rows, left], 0), left, right])
        ranks = vocabulary.merged(
            tokens[rows, changed_pos], tokens[rows, next_pos[rows, changed_pos]]
        )
        tree_offsets = rows * 2 * width
        nodes = changed_pos + width
        flat_trees[tree_offsets + nodes] = ranks * width + changed_pos
        for _ in range(width.bit_length() - 1):
            min_values = np.minimum(
                flat_trees[tree_offsets + nodes], flat_trees[tree_offsets + (nodes ^ 1)]
            )
            nodes >>= 1
            flat_trees[tree_offsets + nodes] = min_values
    return tokens


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece. Return the token starting at each byte position, or ``NO_TOKEN``."""
    size = len(piece)
    tokens = [ranks[piece[pos : pos + 1]] for pos in range(size)]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    tree = [NO_TOKEN * size] * (2 * size)

    def update_tree(pos: int) -> None:
        has_pair = tokens[pos] != NO_TOKEN and next_pos[pos] < size
        rank = (
            ranks.get(piece[pos : next_pos[next_pos[pos]]], NO_TOKEN)
            if has_pair
            else NO_TOKEN
        )
        node, min_value = size + pos, rank * size + pos
        while node and tree[node] != min_value:
            tree[node] = min_value
            node, min_value = node >> 1, min(min_value, tree[node ^ 1])

    for position in range(size):
        update_tree(position)
    while tree[1] < NO_TOKEN * size:
        token, left = divmod(tree[1], size)
        right = next_pos[left]
        tokens[left], tokens[right] = token, NO_TOKEN
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for position in (right, max(prev_pos[left], 0), left):
            update_tree(position)
    return tokens


def _decode_batches(batches: Batches, tokens: pa.Array) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "token_ids", CHUNK_SIZE // 4):
        token_ids = chunk["token_ids"]
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        offsets = counts_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        doc_tokens = pa.ListArray.from_arrays(
            offsets, token_bytes, mask=token_ids.is_null()
        )
        yield chunk.append_column("decoded", pc.binary_join(doc_tokens, pa.scalar(b"")))
