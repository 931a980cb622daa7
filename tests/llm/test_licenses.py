"""Tests for license scanning: mentions against a brute-force search, and notice matching on synthetic documents."""

from __future__ import annotations

import re

from bidtally.llm.licenses import LICENSE_TEMPLATES, scan_licenses
from bidtally.llm.queries import license_report
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    get_executed_plan,
    random_text,
    read_table_columns,
    table,
    with_conflicting_columns,
)

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def find_license_mentions(text):
    words = tokenize_alphanumeric(text)
    phrases = [(name.split(), label) for name, label in LICENSE_NAMES.items()]
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


def test_finds_all_mentions_regardless_of_word_frequency(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT-License; cc/by CC BY",
        "license",
        "general public license",
        "gnu general public",
        "by cc",
    ]
    texts += ["mit licenses", "mİt license", "cc cc by by"]
    texts += [f"{random_text(1, 200_000)} Apache\nLicense", "mit license " * 20_000]
    rows = [*enumerate(texts), (None, "cc by")]
    result_df = scan_licenses(with_conflicting_columns(table(spark, rows + rows[7:8])))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result_df)
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            [
                (finding.start, finding.label)
                for finding in row.findings
                if finding.is_mention
            ],
        )
        for row in result_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, len(tokenize_alphanumeric(text)), find_license_mentions(text))
            for doc_id, text in rows
        ],
    )


def test_each_template_matches_its_own_text(spark):
    rows = [
        (i, f"{random_text(i, 7)} {template.text} {random_text(0, 3)}")
        for i, template in enumerate(LICENSE_TEMPLATES)
    ]
    for row in scan_licenses(table(spark, rows)).collect():
        assert (7, LICENSE_TEMPLATES[row.doc_id].label) in [
            (finding.start, finding.label) for finding in row.findings
        ]


def test_fuzzy_notice_match_requires_key_phrases_in_position(spark):
    expected_scores = {
        "Permission is hereby granted, free of charge, to any user obtaining a copy of this software": {
            "mit": 15 / 16
        },
        "hereby granted, free of charge, to any person obtaining a copy of this software": {
            "mit": 14 / 16
        },
        "Permission is hereby refused, free of charge, to any person obtaining a copy of this software": {},
        "software this of copy a obtaining person any to free of charge hereby granted is permission": {},
        "Released under the GNU General Public License, version 2.": {
            "gpl": 0.5,
            "gpl-2.0": 1.0,
        },
    }
    results = (
        scan_licenses(table(spark, enumerate(expected_scores)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        {finding.label: finding.score for finding in row.findings} for row in results
    ] == list(expected_scores.values())


def test_finds_notice_missing_rarest_template_words(spark):
    expected_scores = {
        "Released under the Apache License, Version 2.0": {
            "apache": 0.5,
            "apache-2.0": 7 / 8,
        },
        # One key phrase appears one word earlier than in the template.
        "This is free, unencumbered, open software released into the public domain": {
            "unlicense": 9 / 11
        },
    }
    texts = [*expected_scores] * 30 + ["licensed and"]
    results = scan_licenses(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [
        {finding.label: finding.score for finding in row.findings} for row in results
    ] == [*expected_scores.values()] * 30 + [{}]


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    expected = []
    for doc_id, text in read_table_columns(
        sample_tables, "documents", "doc_id", "text"
    ):
        starts, labels = (
            zip(*mentions) if (mentions := find_license_mentions(text)) else ((), ())
        )
        mention_stats = (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        expected.append(
            (
                doc_id,
                len(tokenize_alphanumeric(text)),
                *mention_stats,
                ",".join(sorted(set(labels))),
            )
        )
    report_rows = license_report(spark, sample_tables).collect()
    assert_same_rows([row[:6] for row in report_rows], expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in report_rows
    )
    assert any("gpl-3.0" in row.labels for row in report_rows)
