"""Test helpers and sample data for the text operators. All sample texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "İ ſ K É é x y \x00 \x1c \x85 😀 á",
    "\n\na\n\na",
]

# Column names that the operators use internally, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "word words spans span row digest salt shard score kept count start length position fingerprint component_id node"
    " anchor window trust bucket term toxic vector host lines kinds message perspective piece template token_ids"
    " document copy contaminated n_words"
).split()


def table(spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS {name}"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def read_table_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of random words from a vocabulary of the given size."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
