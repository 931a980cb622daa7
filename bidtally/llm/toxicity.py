"""Toxicity scoring by k-nearest neighbours, using exact TF-IDF cosine similarity over a block-max inverted index.

The vocabulary includes every word in the labelled examples, and every document is queried. A few words can make a long
text toxic, so with plain TF-IDF its nearest neighbours would only share its language and topic. Terms associated with
the toxic label are therefore boosted. The examples are a bounded sample and are broadcast. Document frequencies and
scores cover all documents, but only the examples are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtally.llm.arrays import Batches, iter_chunks, counts_to_offsets
from bidtally.llm.columns import find_all_matches, stable_sample
from bidtally.session import checkpointed

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
BLOCK_SIZE = 64
QUERY_BATCH_SIZE = 128
WORD_BATCH_SIZE = 1 << 18

# A term is frequent if it occurs in more than this fraction of the examples.
FREQUENT_TERM_FRACTION = 1 / 16

# Weights are quantized to this step so that dot products are exact, regardless of summation order or batching.
WEIGHT_QUANTIZATION_STEP = 2.0**-24

# A term is discriminative if its G statistic is significant at 0.001 and it is at least MIN_LIFT times as common in
# toxic examples as in clean ones.
MIN_G_STATISTIC = 10.83
MIN_LIFT = 10

# TF-IDF multiplier for discriminative terms, so that the other words of a long text do not dilute them.
TOXIC_TERM_BOOST = 100.0

# Smoothing term added to the total vote weight, so that a few distant neighbours cannot determine a score.
VOTE_SMOOTHING_WEIGHT = 1.0

_EVIDENCE_SCHEMA = "evidence array<struct<doc_id:long, toxic:int, similarity:double>>"
_VECTOR_SCHEMA = "vector array<struct<term:int, weight:float>>"


class SparseVectors(NamedTuple):
    """A batch of ``count`` L2-normalised sparse vectors in coordinate (COO) format, sorted by row and term."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, term_weights: pa.ListArray) -> SparseVectors:
        """Build L2-normalised, quantized vectors from lists of ``(term, weight)``."""
        sizes = term_weights.value_lengths().to_numpy()
        entries = term_weights.flatten()
        weights = entries.field("weight").to_numpy().astype(np.float32)
        for start, end in pairwise(counts_to_offsets(sizes).tolist()):
            vector = weights[start:end].astype(float)
            weights[start:end] = (
                np.ceil(vector / np.sqrt(np.sum(vector**2)) / WEIGHT_QUANTIZATION_STEP)
                * WEIGHT_QUANTIZATION_STEP
            )
        rows = np.repeat(np.arange(len(term_weights), dtype=np.int32), sizes)
        return cls(len(term_weights), rows, entries.field("term").to_numpy(), weights)


class Vocabulary(NamedTuple):
    """The sorted word hashes of the examples and their weights. A hash's index is its term id."""

    words: np.ndarray
    weights: np.ndarray

    def tf_idf(self, texts: pa.ListArray) -> pa.ListArray:
        """Convert lists of word hashes to lists of ``(term, weight)``, using sublinear (log) term frequency."""
        words = texts.flatten().to_numpy()
        rows = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
        terms = np.searchsorted(self.words, words)
        in_vocab = terms < len(self.words)
        in_vocab[in_vocab] = self.words[terms[in_vocab]] == words[in_vocab]
        row_term_keys, counts = np.unique(
            rows[in_vocab] << 32 | terms[in_vocab], return_counts=True
        )
        terms = row_term_keys.astype(np.int32)
        entries = {
            "term": terms,
            "weight": ((1 + np.log(counts)) * self.weights[terms]).astype(np.float32),
        }
        sizes = np.bincount(row_term_keys >> 32, minlength=len(texts))
        return pa.ListArray.from_arrays(
            counts_to_offsets(sizes), pa.record_batch(entries).to_struct_array()
        )


class BlockMaxIndex:
    """Inverted index of the examples, with long posting lists split into blocks that store their maximum weight.

    A query scans the short posting lists of its rare terms in full. Those of frequent terms are stored densely and are
    scanned only in blocks whose upper bound could still reach the top k. The index size scales with the size of the
    examples. See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
    """

    def __init__(self, examples: SparseVectors, n_terms: int):
        self.n_blocks = -(-examples.count // BLOCK_SIZE)
        posting_lengths = np.bincount(examples.terms, minlength=n_terms)
        self.is_frequent = posting_lengths > FREQUENT_TERM_FRACTION * examples.count
        self.columns = np.cumsum(self.is_frequent, dtype=np.int32) - 1
        dense = self._frequent_part(examples, self.n_blocks * BLOCK_SIZE)
        self.blocks = dense.reshape(self.n_blocks, BLOCK_SIZE, dense.shape[1])
        self.maxima = self.blocks.max(axis=1).astype(float)
        is_rare = ~self.is_frequent[examples.terms]
        order = np.argsort(examples.terms[is_rare], kind="stable")
        self.examples = examples.rows[is_rare].astype(
            np.min_scalar_type(examples.count)
        )[order]
        self.weights = examples.weights[is_rare][order]
        self.starts = counts_to_offsets(np.where(self.is_frequent, 0, posting_lengths))

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of the ``k`` nearest examples for each query.

        Ties go to the lower index, and missing neighbours are padded with index -1. Each query first scores the block
        with the highest upper bound, then prunes the blocks that cannot reach its k-th best score.
        """
        scores = self._score_rare_terms(queries)
        frequent_weights = self._frequent_part(queries, queries.count).astype(float)
        rare_maxima = scores.max(axis=2)
        upper_bounds = rare_maxima + frequent_weights @ self.maxima.T
        seed_scores = np.zeros((queries.count, BLOCK_SIZE))
        for query in np.flatnonzero(upper_bounds.any(axis=1)):
            block = upper_bounds[query].argmax()
            seed_scores[query] = (
                scores[query, block] + self.blocks[block] @ frequent_weights[query]
            )
        is_candidate = (
            upper_bounds
            >= np.maximum(
                _compute_pruning_thresholds(rare_maxima, k),
                _compute_pruning_thresholds(seed_scores, k),
            )[:, None]
        )
        for block in np.flatnonzero(is_candidate.any(axis=0)):
            scores[is_candidate[:, block], block] += self._score_blocks(
                frequent_weights, block, is_candidate[:, block]
            )

        indices = np.full((queries.count, k), -1)
        similarities = np.zeros((queries.count, k))
        for query, threshold in enumerate(
            _compute_pruning_thresholds(scores.max(axis=2), k)
        ):
            query_scores = scores[query].ravel()
            candidates = np.flatnonzero(query_scores >= threshold)
            top_k = candidates[np.argsort(-query_scores[candidates], kind="stable")[:k]]
            indices[query, : len(top_k)], similarities[query, : len(top_k)] = (
                top_k,
                query_scores[top_k],
            )
        return indices, similarities

    def _frequent_part(self, vectors: SparseVectors, n_rows: int) -> np.ndarray:
        """Return a dense matrix of frequent-term weights, with one row per vector."""
        frequent_mask = self.is_frequent[vectors.terms]
        dense = np.zeros((n_rows, np.count_nonzero(self.is_frequent)), np.float32)
        dense[
            vectors.rows[frequent_mask], self.columns[vectors.terms[frequent_mask]]
        ] = vectors.weights[frequent_mask]
        return dense

    def _score_rare_terms(self, queries: SparseVectors) -> np.ndarray:
        """Return the rare terms' contribution to cosine similarity, indexed by query, block and example."""
        scores = np.zeros((queries.count, self.n_blocks * BLOCK_SIZE))
        is_rare = ~self.is_frequent[queries.terms]
        starts = self.starts[queries.terms[is_rare]]
        ends = self.starts[queries.terms[is_rare] + 1]
        weights = queries.weights[is_rare].astype(float)
        query_offsets = counts_to_offsets(np.bincount(queries.rows[is_rare]))
        for query_scores, (first, last) in zip(scores, pairwise(query_offsets)):
            if posting_slices := list(
                map(slice, starts[first:last].tolist(), ends[first:last].tolist())
            ):
                products = np.repeat(
                    weights[first:last], ends[first:last] - starts[first:last]
                )
                products *= np.concatenate(
                    [self.weights[postings] for postings in posting_slices]
                )
                np.add.at(
                    query_scores,
                    np.concatenate(
                        [self.examples[postings] for postings in posting_slices]
                    ),
                    products,
                )
        return scores.reshape(queries.count, self.n_blocks, BLOCK_SIZE)

    def _score_blocks(
        self, frequent_weights: np.ndarray, block: int, query_mask: np.ndarray
    ) -> np.ndarray:
        """Return the frequent terms' contribution to the similarity of each selected query to a block's examples."""
        return frequent_weights[query_mask] @ self.blocks[block].astype(float).T


def _compute_pruning_thresholds(known: np.ndarray, k: int) -> np.ndarray:
    """Return a positive lower bound on each query's top-k similarities, given ``known`` scores of distinct examples."""
    kth_score = (
        np.partition(known, -k)[:, -k]
        if 0 < k <= known.shape[1]
        else np.zeros(len(known))
    )
    return np.maximum(kth_score, WEIGHT_QUANTIZATION_STEP**2)


class KnnClassifier(NamedTuple):
    """The model state broadcast to tasks for neighbour search. ``doc_ids`` and ``labels`` are in index order."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray


def score_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 30_000,
) -> DataFrame:
    """Return each ``doc_id`` with its calibrated toxicity probability ``score`` and its neighbours as ``evidence``.

    ``labels_df`` provides ``toxic`` (0 or 1) for some ids in ``docs_df``. The classifier is fitted on a deterministic
    sample of at most ``max_examples`` of them, which bounds its size, and keeps their full vocabulary. Votes are
    weighted by squared cosine similarity. A row's score depends only on its text.

    Null labels are skipped, conflicting labels resolve to toxic, and examples are deduplicated by text. A text that
    shares no word with any example, such as a null text, gets no evidence and the score for zero toxic votes, which is
    0 if there are no examples. Every input row produces one output row, regardless of its id. Other columns are ignored.
    """
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text"
    )
    word_hashes = _hash_words("text").alias("words")
    digests_df = checkpointed(texts_df.drop("text"))
    labelled_df = texts_df.join(
        F.broadcast(_sample_training_examples(digests_df, labels_df, max_examples)),
        ["doc_id", "digest"],
    )
    examples_df = checkpointed(
        labelled_df.distinct().select("doc_id", "digest", "toxic", word_hashes)
    )
    term_weights = (
        _compute_term_weights(texts_df, examples_df, digests_df.count())
        .toArrow()
        .sort_by("word")
    )
    vocabulary = Vocabulary(
        term_weights["word"].to_numpy(), term_weights["weight"].to_numpy()
    )
    classifier = broadcast(_fit_index(examples_df, vocabulary))

    def search_neighbours(queries_df: DataFrame, k: int) -> DataFrame:
        schema = f"{queries_df.drop('words').schema.toDDL()}, {_EVIDENCE_SCHEMA}"
        return queries_df.mapInArrow(
            partial(_find_nearest_neighbours, classifier=classifier, k=k), schema
        )

    # Calibrate on leave-one-out votes: each example is excluded from its own neighbours.
    neighbours_df = search_neighbours(examples_df, n_neighbours + 1)
    other_neighbours = F.expr(
        f"slice(filter(evidence, example -> example.doc_id <> doc_id), 1, {n_neighbours})"
    )
    intercept, slope = _fit_platt_scaling(
        neighbours_df.select(
            _compute_weighted_vote(other_neighbours).alias("vote"), "toxic"
        ).toArrow()
    )

    score = 1 / (
        1 + F.exp(-(intercept + slope * _compute_weighted_vote(F.col("evidence"))))
    )
    return search_neighbours(
        texts_df.select("doc_id", word_hashes), n_neighbours
    ).select("doc_id", score.alias("score"), "evidence")


def _hash_words(text_col: str) -> Column:
    """Tokenize lower-cased text and return a 64-bit hash of each word."""
    return F.transform(
        find_all_matches(F.lower(text_col), TERM_PATTERN), lambda word: F.xxhash64(word)
    )


def _sample_training_examples(
    digests_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and return ``doc_id``, ``digest`` and ``toxic`` for each distinct text."""
    resolved_labels_df = (
        labels_df.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("int(max(toxic) > 0) AS toxic"))
    )
    labelled_df = digests_df.join(
        F.broadcast(stable_sample(resolved_labels_df, "doc_id", max_examples)), "doc_id"
    )
    return labelled_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _flag_discriminative_terms(examples_df: DataFrame) -> DataFrame:
    """Return each ``word`` in the examples, flagged ``is_telling`` if it is significantly associated with toxicity."""
    n_toxic, n_clean = examples_df.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    words_df = examples_df.select(
        "toxic", F.explode(F.array_distinct("words")).alias("word")
    )
    counts_df = words_df.groupBy("word").agg(
        F.expr("count_if(toxic = 1) AS toxic"), F.expr("count_if(toxic = 0) AS clean")
    )

    def sum_n_log_n(*counts: Column) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

    toxic = F.col("toxic")
    clean = F.col("clean")
    total = F.lit(n_toxic + n_clean)
    cell_sum = sum_n_log_n(toxic, clean, n_toxic - toxic, n_clean - clean, total)
    marginal_sum = sum_n_log_n(
        toxic + clean, total - toxic - clean, F.lit(n_toxic), F.lit(n_clean)
    )
    is_discriminative = (toxic * n_clean >= MIN_LIFT * clean * n_toxic) & (
        2 * (cell_sum - marginal_sum) >= MIN_G_STATISTIC
    )
    return counts_df.select("word", is_discriminative.alias("is_telling"))


def _compute_term_weights(
    texts_df: DataFrame, examples_df: DataFrame, n_docs: int
) -> DataFrame:
    """Return the ``weight`` of each ``word`` in the examples: its IDF over all texts, boosted if discriminative."""
    words_df = texts_df.select(
        F.explode(F.array_distinct(_hash_words("text"))).alias("word")
    )
    doc_freq_df = (
        words_df.join(F.broadcast(_flag_discriminative_terms(examples_df)), "word")
        .groupBy("word", "is_telling")
        .count()
    )
    weight = F.log1p(n_docs / F.col("count")) * F.when(
        F.col("is_telling"), TOXIC_TERM_BOOST
    ).otherwise(1.0)
    return doc_freq_df.select("word", weight.alias("weight"))


def _fit_index(examples_df: DataFrame, vocabulary: Vocabulary) -> KnnClassifier:
    """Build the classifier, clustering examples by label and most frequent word to keep block upper bounds tight."""

    def vectorize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "words", WORD_BATCH_SIZE):
            word_counts = (
                np.unique(words.values.to_numpy(), return_counts=True)
                for words in chunk["words"]
            )
            top_words = pa.array(
                [
                    words[counts.argmax()] if len(words) else 0
                    for words, counts in word_counts
                ],
                pa.int64(),
            )
            metadata = chunk.drop_columns("words").append_column("commonest", top_words)
            yield metadata.append_column("vector", vocabulary.tf_idf(chunk["words"]))

    table = examples_df.mapInArrow(
        vectorize,
        f"doc_id long, digest long, toxic int, commonest long, {_VECTOR_SCHEMA}",
    ).toArrow()
    table = table.combine_chunks()
    table = table.sort_by(
        [(name, "ascending") for name in ("toxic", "commonest", "digest")]
    )
    doc_ids = table["doc_id"].to_numpy()
    labels = table["toxic"].to_numpy()
    vectors = SparseVectors.of(table["vector"].combine_chunks())
    del table
    pa.default_memory_pool().release_unused()
    return KnnClassifier(
        vocabulary, BlockMaxIndex(vectors, len(vocabulary.words)), doc_ids, labels
    )


def _find_nearest_neighbours(
    batches: Batches, classifier: Broadcast[KnnClassifier], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows with ``words`` replaced by ``evidence``, their ``k`` nearest examples."""
    vocabulary, index, doc_ids, labels = classifier.value
    chunks = iter_chunks(batches, "words", WORD_BATCH_SIZE)
    for query_batch in (
        chunk.slice(offset, QUERY_BATCH_SIZE)
        for chunk in chunks
        for offset in range(0, len(chunk), QUERY_BATCH_SIZE)
    ):
        indices, similarities = index.nearest(
            SparseVectors.of(vocabulary.tf_idf(query_batch["words"])), k
        )
        is_match = similarities > 0
        neighbours = {
            "doc_id": doc_ids[indices[is_match]],
            "toxic": labels[indices[is_match]],
            "similarity": similarities[is_match],
        }
        evidence = pa.ListArray.from_arrays(
            counts_to_offsets(is_match.sum(axis=1)),
            pa.record_batch(neighbours).to_struct_array(),
        )
        yield query_batch.drop_columns("words").append_column("evidence", evidence)


def _compute_weighted_vote(evidence: Column) -> Column:
    """Return the smoothed fraction of neighbour weight that is toxic, or 0 if there are no neighbours."""
    total_weight = F.aggregate(
        evidence,
        F.lit(VOTE_SMOOTHING_WEIGHT),
        lambda acc, neighbour: acc + neighbour.similarity**2,
    )
    toxic_weight = F.aggregate(
        evidence,
        F.lit(0.0),
        lambda acc, neighbour: acc + neighbour.toxic * neighbour.similarity**2,
    )
    return F.coalesce(toxic_weight / total_weight, F.lit(0.0))


def _fit_platt_scaling(examples: pa.Table) -> tuple[float, float]:
    """Fit a logistic regression of label on vote with Platt's smoothed targets, and return its intercept and slope."""
    votes = examples["vote"].to_numpy()
    is_toxic = examples["toxic"].to_numpy() == 1
    if not len(votes):
        return -np.inf, 0.0
    order = np.lexsort((is_toxic, votes))
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )[order]
    features = np.stack([np.ones(len(votes)), votes[order]], axis=1)
    weights = np.zeros(2)
    for _ in range(200):
        predicted = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (predicted * (1 - predicted)) @ features + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, features.T @ (targets - predicted))
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])
