"""Tests for quality filtering: metrics against a Python reference, and the likelihood ratio on held-out labels."""

from __future__ import annotations

import re
from collections import Counter

from bidtally.llm.quality import (
    assess_quality,
    fit_log_ratios,
    filter_quality_documents,
)
from bidtally.llm.queries import (
    HOLDOUT_CONDITION,
    quality_report,
    read_table,
    read_trusted_ids,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    get_executed_plan,
    random_text,
    read_table_columns,
    table,
    ngrams,
    with_conflicting_columns,
)


def expected_quality_metrics(doc_id, text):
    words, text = split_on_whitespace(text), text or ""
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    counts = Counter(trigrams := ngrams(words, 3))
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_computes_metrics_for_edge_cases_without_trusted_documents(spark):
    repeated_prefix = f"{random_text(1, 15)} {random_text(1, 15)} "
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "x\r\nx\n \n \nx",
        "<#*$%&|>!",
        random_text(1, 49),
        random_text(1, 50),
    ]
    texts += [
        repeated_prefix + random_text(2, 30),
        repeated_prefix + random_text(2, 29),
        random_text(3, 200_000, vocabulary=300),
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(1, 60)),
        (1, ""),
        (1, random_text(4, 60)),
    ]
    quality_df = assess_quality(
        with_conflicting_columns(table(spark, rows)), table(spark, [], "doc_id long")
    )
    assert_same_rows(
        quality_df,
        [
            (*row, not row[-1], 0.0)
            for row in (expected_quality_metrics(*row) for row in rows)
        ],
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(quality_df))


def test_drops_out_of_distribution_text_and_preserves_other_columns(spark):
    clean_rows = [(i, random_text(i, 400, vocabulary=60)) for i in range(300)]
    # Synthetic, deliberately corrupted text.
    corrupted_rows = [
        (1000 + doc_id, text.upper().replace(" ", "!! "))
        for doc_id, text in clean_rows[:30]
    ]
    docs_df = with_conflicting_columns(table(spark, clean_rows + corrupted_rows))
    trusted_df = table(
        spark, [(None,), (0,), *((i,) for i in range(200))], "doc_id long"
    )
    assert_same_rows(
        filter_quality_documents(docs_df, trusted_df), docs_df.where("doc_id < 1000")
    )
    assert fit_log_ratios(docs_df, trusted_df, max_trusted=50) == fit_log_ratios(
        docs_df.repartition(7), trusted_df, max_trusted=50
    )


def test_accuracy_on_held_out_labels(spark, sample_tables):
    trusted_df = read_trusted_ids(spark, sample_tables).where(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    quality_df = assess_quality(
        read_table(spark, sample_tables, "documents"), trusted_df
    ).where("NOT base_failed")
    held_out_rows = quality_df.join(
        read_table(spark, sample_tables, "labels").where(HOLDOUT_CONDITION), "doc_id"
    ).collect()
    assert all(row.kept for row in held_out_rows if row.quality == 1)
    assert 4 * sum(row.kept for row in held_out_rows if row.quality == 0) < sum(
        row.quality == 0 for row in held_out_rows
    )


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    expected = [
        expected_quality_metrics(*row)
        for row in read_table_columns(sample_tables, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        quality_report(spark, sample_tables).drop("kept", "score"), expected
    )
