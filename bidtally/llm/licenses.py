"""License detection with a positional index of rare words, using only DataFrame functions.

Document frequencies in the corpus determine which words of each license template are rare. Only those are indexed,
with their offsets in the template. Each rare word in a document votes for the template start implied by its position;
where enough votes agree, the passage is compared with the template and checked for the required key phrases. The size
of the broadcast tables is bounded by the templates, and only candidate passages are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtally.llm.columns import split_alphanumeric_words
from bidtally.session import checkpointed

# A license name alone is weaker evidence than the text of its notice.
MENTION_SCORE = 0.5


@dataclass(frozen=True)
class LicenseTemplate:
    """The standard text of a license notice and the key phrases a passage must contain to match it."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    is_mention: bool = False


def make_mention_template(label: str, name: str) -> LicenseTemplate:
    """Create a template that matches a license name word for word."""
    return LicenseTemplate(label, name, (name,), is_mention=True)


# Names of common licenses, and the opening words of their standard notices.
LICENSE_TEMPLATES = (
    make_mention_template("gpl", "GNU General Public License"),
    make_mention_template("apache", "Apache License"),
    make_mention_template("cc-by", "CC BY"),
    make_mention_template("mit", "MIT License"),
    LicenseTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("All rights reserved",)
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "apache-2.0", "SPDX-License-Identifier: Apache-2.0", ("Identifier: Apache-2.0",)
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "cc-by-4.0",
        "Creative Commons Attribution 4.0 International License",
        ("Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC", ("CC BY-NC",)),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("Attribution-NonCommercial",),
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", ("CC BY-ND",)),
    LicenseTemplate("cc-by-sa", "CC BY-SA", ("CC BY-SA",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("Attribution-ShareAlike",),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("distribute this software", "with or without fee"),
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("hereby granted", "free of charge"),
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", ("Identifier: MIT",)),
    LicenseTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    rare_words: int = 6,
    min_agreement: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``findings`` of each document, sorted by start position.

    A finding has a ``start`` (0-based word offset), a ``label``, ``is_mention`` and a ``score``. It requires all of a
    template's key phrases and at least ``min_agreement`` of its words in the expected positions. That fraction is the
    score, except that mentions score ``MENTION_SCORE``. Every mention is reported. Words are alphanumeric, with ASCII
    letters lowercased. Up to ``rare_words`` words per template are indexed, or more if a match could miss all of them,
    so the findings depend neither on that setting nor on the other documents.

    Null text has no words. Rows with the same id, including null, are treated as one document with deduplicated
    findings and the word count of the longest row. Other columns are ignored.
    """
    tokenized_df = docs_df.select(
        "doc_id", split_alphanumeric_words(F.col("text")).alias("words")
    )
    templates_df = _build_template_df(docs_df.sparkSession, templates)
    postings_df = checkpointed(
        _build_rare_word_postings(tokenized_df, templates_df, rare_words, min_agreement)
    )

    # Keep each document's first word even if unmatched, so the same scan also yields the documents without findings.
    tokens_df = tokenized_df.select(
        "doc_id", "words", F.posexplode_outer("words").alias("position", "word")
    )
    hits_df = tokens_df.join(F.broadcast(postings_df), "word", "left").filter(
        "template IS NOT NULL OR nvl(position, 0) = 0"
    )
    aligned_df = hits_df.selectExpr(
        "doc_id",
        "bigint(size(words)) AS n_words",
        "template",
        "min_votes",
        "offset",
        "position - offset AS start",
        "slice(words, greatest(start, 0) + 1, length + least(start, 0)) AS passage",
    )
    candidates_df = aligned_df.groupBy(
        "doc_id", "n_words", "template", "min_votes", "start", "passage"
    ).agg(F.count_distinct("offset").alias("votes"))
    verified_df = candidates_df.join(
        F.broadcast(templates_df), "template", "left"
    ).withColumn("finding", _verify_candidate(min_agreement))
    return verified_df.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set("finding")).alias("findings"),
    )


def _build_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    schema = "array<struct<label:string, text:string, key_phrases:array<string>, is_mention:boolean>>"
    template_array = F.from_json(
        F.lit(json.dumps([asdict(template) for template in templates])), schema
    )
    exploded_df = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "given")
    )
    return exploded_df.select(
        "template",
        "given.label",
        "given.is_mention",
        split_alphanumeric_words(F.col("given.text")).alias("wording"),
        F.transform(
            "given.key_phrases",
            lambda phrase: _join_and_pad_words(split_alphanumeric_words(phrase)),
        ).alias("key_phrases"),
    )


def _build_rare_word_postings(
    tokenized_df: DataFrame, known: DataFrame, rare_words: int, min_agreement: float
) -> DataFrame:
    """Index the words with the highest inverse document frequency (IDF) in each of the ``known`` templates.

    Only words that occur in the corpus are considered, and a match can miss at most ``n_spare`` of them. At least one
    more than that is indexed, and ``min_votes`` is the number left if every miss falls on an indexed word, so the index
    has no false negatives.

    Additional words with less than half the template's highest IDF are skipped, as they would add many hits and little
    evidence. A template with a key-phrase word absent from the corpus is also skipped: it cannot match, and only its
    common words would be left to index.
    """
    key_words_sql = (
        "array_remove(split(array_join(key_phrases, ''), ' '), '') AS key_words"
    )
    postings_df = known.selectExpr(
        "template",
        key_words_sql,
        "size(wording) length",
        "posexplode(wording) AS (offset, word)",
    )
    doc_words_df = tokenized_df.select(
        F.explode(F.array_distinct("words")).alias("word")
    )
    doc_freq_df = (
        doc_words_df.join(F.broadcast(postings_df.select("word")), "word", "left_semi")
        .groupBy("word")
        .count()
    )
    idf = F.log1p(tokenized_df.count() / F.col("count"))
    weighted_df = doc_freq_df.join(F.broadcast(postings_df), "word").withColumn(
        "idf", idf
    )
    template_window = Window.partitionBy("template")
    n_required = F.size(
        F.filter(
            F.sequence(F.lit(0), "length"),
            lambda count: count / F.col("length") < min_agreement,
        )
    )
    rank = F.row_number().over(template_window.orderBy(F.desc("idf"), "offset"))
    max_misses = F.col("n_spare")
    is_rare = (rank <= max_misses + 1) | (
        (rank <= rare_words) & (2 * F.col("idf") >= F.max("idf").over(template_window))
    )
    can_match = (max_misses >= 0) & (
        F.size(F.array_except("key_words", F.collect_set("word").over(template_window)))
        == 0
    )
    with_max_misses_df = weighted_df.withColumn(
        "n_spare", F.count("*").over(template_window) - n_required
    )
    indexed_df = with_max_misses_df.withColumn(
        "is_indexed", is_rare & can_match
    ).filter("is_indexed")
    min_votes = F.count("*").over(template_window) - max_misses
    return indexed_df.select(
        "word", "template", "offset", "length", min_votes.alias("min_votes")
    )


def _verify_candidate(min_agreement: float) -> Column:
    """Return a candidate's finding, or null. The candidate's start is negative if the document begins mid-template."""
    expected_words = F.expr("slice(wording, 1 - least(start, 0), size(passage))")
    matches = F.filter(
        F.zip_with("passage", expected_words, lambda word, expected: word == expected),
        lambda is_match: is_match,
    )
    agreement = F.size(matches) / F.size("wording")
    has_key_phrases = F.forall(
        "key_phrases",
        lambda phrase: _join_and_pad_words(F.col("passage")).contains(phrase),
    )
    score = F.when(F.col("is_mention"), MENTION_SCORE).otherwise(agreement)
    finding = F.struct(
        F.expr("bigint(greatest(start, 0)) AS start"),
        "label",
        "is_mention",
        score.alias("score"),
    )
    return F.when(
        F.expr("votes >= min_votes") & has_key_phrases & (agreement >= min_agreement),
        finding,
    )


def _join_and_pad_words(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
