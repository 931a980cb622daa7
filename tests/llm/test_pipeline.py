"""Tests for the corpus pipeline stages, including null, duplicate and empty inputs."""

from __future__ import annotations

import pytest

import corpus_pipeline
from bidtally.llm import queries
from bidtally.llm.bpe import decode
from bidtally.session import checkpointed
from tests.comparing import assert_same_rows
from tests.llm.samples import random_text, table, with_conflicting_columns

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def write_tables(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        table(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


def test_limits_arrow_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    queries.limit_arrow_batch_size(session)
    assert session.conf.get(queries.ARROW_BATCH_SETTING) == queries.ARROW_BATCH_SIZE
    session.conf.set(queries.ARROW_BATCH_SETTING, "32m")
    queries.limit_arrow_batch_size(session)
    assert session.conf.get(queries.ARROW_BATCH_SETTING) == "32m"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The password is a dummy test value.
    texts = [
        random_text(1, 90),
        "too short",
        None,
        random_text(1, 90).upper(),
        random_text(2, 90),
        f"{random_text(3, 90)} password=hunter22",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, random_text(4, 90))]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, benchmark=[(1, random_text(2, 13))]
    )
    docs_df, doc_ids_per_stage = (
        with_conflicting_columns(queries.read_table(spark, data_dir, "documents")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = checkpointed(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        doc_ids_per_stage.append(
            [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
        )
    assert doc_ids_per_stage == [[None, 0, 0, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5]]

    expected = [(0, texts[0]), (5, f"{random_text(3, 90)} password=[REDACTED]")]
    assert_same_rows(
        docs_df.select("doc_id", "n_chars"),
        [(doc_id, len(text)) for doc_id, text in expected],
    )
    decoded_df = decode(
        corpus_pipeline.run(spark, data_dir), queries.load_default_vocabulary()
    )
    assert_same_rows(decoded_df.selectExpr("doc_id", "string(decoded)"), expected)


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([0, 1, 4, 4, 4])))
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, empty_folder, number, n_rows
):
    docs_df = table(
        spark, [(None, None), (1, None), (2, ""), (2, "")], SCHEMAS["documents"]
    )
    assert (
        len(
            corpus_pipeline.STAGES[number][1](
                spark, with_conflicting_columns(docs_df), empty_folder
            ).collect()
        )
        == n_rows
    )
