"""Tests for toxicity scoring: the index against brute force, and scores on held-out labels. All insults are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from bidtally.llm.queries import read_table, toxicity_report
from bidtally.llm.toxicity import BlockMaxIndex, SparseVectors, score_toxicity
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def to_sparse_vectors(matrix):
    entries = [
        [{"term": term, "weight": row[term]} for term in np.flatnonzero(row)]
        for row in matrix
    ]
    return SparseVectors.of(pa.array(entries))


def test_index_finds_exact_neighbors_without_scoring_every_block(monkeypatch):
    rng = np.random.default_rng(1)
    examples, queries = (
        rng.random((size, 40)) * (rng.random((size, 40)) < 0.06) for size in (3000, 200)
    )
    examples = examples[np.argsort(examples.argmax(axis=1))]
    index = BlockMaxIndex(to_sparse_vectors(examples), 40)
    scored_block_counts = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_block_counts.append(args[-1].sum()) or score_blocks(*args),
    )
    neighbors, similarities = index.nearest(to_sparse_vectors(queries), 10)

    def l2_normalize(matrix):
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )

    expected = l2_normalize(queries) @ l2_normalize(examples).T
    assert np.allclose(similarities, -np.sort(-expected)[:, :10])
    assert np.allclose(
        similarities[similarities > 0],
        np.take_along_axis(expected, neighbors, 1)[similarities > 0],
    )
    assert sum(scored_block_counts) < 0.5 * len(queries) * index.n_blocks


def test_breaks_ties_by_lowest_example_index():
    neighbors, _ = BlockMaxIndex(to_sparse_vectors(np.ones((200, 2))), 2).nearest(
        to_sparse_vectors(np.ones((1, 2))), 3
    )
    assert neighbors.tolist() == [[0, 1, 2]]


def test_returns_scores_and_evidence_including_edge_cases(spark):
    examples = [
        (i, random_text(i, 80, 200) + " grumpkin" * (i % 5 == 0)) for i in range(200)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (9999, 1),
    ]
    toxic_rows = [
        (300, "You GRUMPKIN!"),
        (300, "You GRUMPKIN!"),
        (None, "grumpkin"),
        (301, f"{random_text(1, 200_000)} grumpkin"),
    ]
    non_toxic_rows = [(400 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (1000, random_text(7, 80, 200))
    ]
    docs_df = table(spark, examples + toxic_rows + non_toxic_rows)
    labels_df = table(spark, labels, LABELS_SCHEMA)
    scored_rows = score_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    ).collect()
    assert len(scored_rows) == docs_df.count()
    for row in scored_rows:
        if row.doc_id in (None, 300, 301):
            assert (
                row.score > 0.9
                and [example.doc_id % 5 for example in row.evidence] == [0] * 15
            )
        elif row.doc_id == 1000:
            assert (
                0 < row.score < 0.05
                and [example.toxic for example in row.evidence] == [0] * 15
            )
        elif row.doc_id >= 400:
            assert 0 < row.score < 0.05 and row.evidence == []


def test_detects_weakest_term_in_large_toxic_vocabulary(spark):
    # The insults are synthetic test data.
    toxic_text = " ".join(f"grumpkin{i}" for i in range(3000))
    texts = [toxic_text] * 20 + ["snarkle"] * 10 + ["hello"] * 100
    examples = [(i, f"{text} {i}") for i, text in enumerate(texts)]
    labels_df = table(
        spark,
        [(i, int(text != "hello")) for i, text in enumerate(texts)],
        LABELS_SCHEMA,
    )
    row = (
        score_toxicity(table(spark, [*examples, (500, "snarkle")]), labels_df)
        .filter("doc_id = 500")
        .first()
    )
    assert sorted(example.doc_id for example in row.evidence) == list(range(20, 30))
    assert row.score > 0.9


def test_finds_neighbors_for_terms_too_rare_to_be_significant(spark):
    # The insult is synthetic test data.
    texts = [
        "snarkle one",
        "snarkle two",
        "hello three",
        "hello four",
        "snarkle",
        "hello",
    ]
    labels_df = table(spark, [(0, 1), (1, 1), (2, 0), (3, 0)], LABELS_SCHEMA)
    toxic_row, non_toxic_row = (
        score_toxicity(table(spark, enumerate(texts)), labels_df)
        .orderBy("doc_id")
        .collect()[-2:]
    )
    assert [
        {example.doc_id for example in row.evidence}
        for row in (toxic_row, non_toxic_row)
    ] == [{0, 1}, {2, 3}]
    assert toxic_row.score > 0.5 > non_toxic_row.score


def test_index_size_scales_with_postings_not_terms_times_blocks():
    size = 6400
    index = BlockMaxIndex(
        SparseVectors(size, np.arange(size), np.arange(size), np.ones(size)), size
    )
    assert sum(np.asarray(value).nbytes for value in vars(index).values()) < 100 * size


def test_score_is_zero_without_labels(spark):
    assert_same_rows(
        score_toxicity(
            table(spark, [(1, "grumpkin")]), table(spark, [], LABELS_SCHEMA)
        ),
        [(1, 0.0, [])],
    )


def test_accuracy_and_calibration_on_held_out_labels(spark, sample_tables):
    report_rows = (
        toxicity_report(spark, sample_tables)
        .join(read_table(spark, sample_tables, "labels"), "doc_id")
        .collect()
    )
    held_out_rows = [row for row in report_rows if row.held_out]
    true_positives = sum(row.predicted * row.toxic for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out_rows)
    assert true_positives >= 0.6 * sum(row.toxic for row in held_out_rows)
    assert abs(sum(row.score - row.toxic for row in held_out_rows)) < 0.05 * len(
        held_out_rows
    )
    neighbor_ids = {
        example_id
        for row in report_rows
        for example_id in row.nearest_examples.split(",")
    }
    assert not neighbor_ids & {str(row.doc_id) for row in held_out_rows}
