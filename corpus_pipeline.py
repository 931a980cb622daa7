"""Corpus pipeline: quality filtering, near-deduplication, decontamination, secret redaction and byte-level BPE.

Each stage takes the session, the previous stage's output, and the folder containing the ``labels`` and ``benchmark``
tables. Every stage except the last preserves the input columns, whatever their names. Usage::

    spark-submit corpus_pipeline.py <folder> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtally.llm.decontamination import find_contamination
from bidtally.llm.quality import filter_quality_documents
from bidtally.llm.queries import (
    load_default_vocabulary,
    limit_arrow_batch_size,
    read_table,
    tokenize_round_trip,
    read_trusted_ids,
)
from bidtally.llm.secret_scan import redact_secrets
from bidtally.llm.simhash import find_near_duplicate_groups
from bidtally.session import (
    build_session,
    checkpointed,
    get_scratch_folder,
    scratch_space,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules. Null or empty text never passes."""
    return filter_quality_documents(docs, read_trusted_ids(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the lowest document id in each SimHash group. Rows with a null id are dropped."""
    limit_arrow_batch_size(spark)
    grouped_by_id = (
        find_near_duplicate_groups(docs).dropna(subset="doc_id").groupBy("doc_id")
    )
    dedup_flags_df = grouped_by_id.agg(
        F.expr("bool_or(doc_id = component_id) AS stays"),
        F.expr("count(*) > 1 AS is_repeated"),
    )
    # Checkpoint only the ids with rows to drop, so Spark knows their size and can avoid shuffling the text.
    duplicate_ids_df = checkpointed(dedup_flags_df.filter("NOT stays OR is_repeated"))
    keyed_df = docs.dropna(subset="doc_id").select(
        "doc_id", F.struct("*").alias("document")
    )
    repeated_df = keyed_df.join(
        checkpointed(duplicate_ids_df.filter("stays")), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("document.text")
    )
    deduplicated_df = (
        repeated_df.withColumn("copy", row_number).filter("copy = 1").drop("copy")
    )
    return (
        keyed_df.join(duplicate_ids_df, "doc_id", "left_anti")
        .union(deduplicated_df)
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap too much with the benchmark. Rows sharing an id, even null, are dropped together."""
    limit_arrow_batch_size(spark)
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    # Checkpoint the ids so Spark knows their size and can avoid shuffling the text when there are few of them.
    contaminated_ids_df = checkpointed(
        contamination_df.filter("contaminated").select("doc_id")
    )
    return docs.join(
        contaminated_ids_df,
        docs["doc_id"].eqNullSafe(contaminated_ids_df["doc_id"]),
        "left_anti",
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present. No documents are dropped."""
    limit_arrow_batch_size(spark)
    masked_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text produces no tokens."""
    limit_arrow_batch_size(spark)
    return tokenize_round_trip(docs, load_default_vocabulary())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    outer_scratch_folder = get_scratch_folder(spark)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_space(spark):
        for stage in intermediate_stages:
            docs = checkpointed(stage(spark, docs, sf_dir))
        return checkpointed(final_stage(spark, docs, sf_dir), outer_scratch_folder)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    session = build_session()
    with scratch_space(session):
        run(session, options.folder).write.parquet(options.output)
