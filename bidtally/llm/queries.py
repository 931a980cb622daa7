"""Reports that run each operator on a full input table, replacing long texts and lists with digests.

The input folder contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.llm.bpe import Vocabulary, encode_and_decode
from bidtally.llm.chat import rotate_perspectives
from bidtally.llm.decontamination import find_contamination
from bidtally.llm.html_text import extract_main_text
from bidtally.llm.licenses import scan_licenses
from bidtally.llm.quality import assess_quality
from bidtally.llm.simhash import find_near_duplicate_groups
from bidtally.llm.substrings import remove_repeated_substrings
from bidtally.llm.toxicity import score_toxicity

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "4m"

# Hold out a quarter of the labels to evaluate the toxicity classifier.
HOLDOUT_CONDITION = "(crc32(string(doc_id)) % 4 = 2) IS TRUE"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes for the rest of the session, unless a limit is already configured.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")


def load_default_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation as training data from the perspective of each of its participants."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence name mentions (the base findings), all detected labels and highest score."""

    def distinct_labels_sql(findings_col: str) -> str:
        return f"array_join(sort_array(array_distinct({findings_col}.label)), ',')"

    scanned_docs = scan_licenses(read_table(spark, folder, "documents"))
    return scanned_docs.withColumn(
        "base", F.expr("filter(findings, finding -> finding.is_mention)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        f"{distinct_labels_sql('base')} AS base_labels",
        f"{distinct_labels_sql('findings')} AS labels",
        "nvl(array_max(findings.score), 0D) AS score",
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each page's main text and how many of its blocks are repeated on the same host."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_repeated_blocks",
    )


def tokenize_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's token ids and token count, with digests of the ids and of the decoded bytes."""
    return encode_and_decode(docs, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's BPE token count, with digests of the encoded and decoded output."""
    limit_arrow_batch_size(spark)
    return tokenize_round_trip(
        read_table(spark, folder, "documents"), load_default_vocabulary()
    ).drop("token_ids")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score, predicted label, holdout flag and nearest training examples."""
    training_labels = read_table(spark, folder, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return score_toxicity(
        read_table(spark, folder, "documents"), training_labels
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "array_join(CAST(evidence.doc_id AS array<string>), ',') AS nearest_examples",
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the rules and resembles the trusted documents."""
    return assess_quality(
        read_table(spark, folder, "documents"), read_trusted_ids(spark, folder)
    )


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words repeat an earlier 20-word window, with a digest of the other words."""
    deduplicated = remove_repeated_substrings(read_table(spark, folder, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
