"""Schema discovery: list the paths and value types in JSON text of unknown structure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtally.functions.payloads import get_json_type, parse_json_payload

# Patterns for a JSON string without escapes and for a JSON number.
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"

# Matches the end of an object key. In well-formed JSON, a quote that follows a letter or digit always closes a string.
_AFTER_KEY_PATTERN = r'":(?<=\w":) *+'

# Maps patterns for object values that vary between payloads to constant placeholders of the same type.
_VALUE_PLACEHOLDERS = {
    _PLAIN_STRING_PATTERN: '""',
    rf"{_NUMBER_PATTERN}(?=[,}}])": "0",
    rf"\[{_PLAIN_STRING_PATTERN}(?:, *+{_PLAIN_STRING_PATTERN})*+\]": '[""]',
}

# Matches the maximum nesting depth of Spark's JSON parser.
MAX_DEPTH = 1000

_PATH_TRAVERSAL_SQL = f"""
WITH RECURSIVE nodes (skeleton, json_path, node) MAX RECURSION LEVEL {MAX_DEPTH} AS (
    SELECT skeleton, '$', node FROM {{roots}}
    UNION ALL
    SELECT skeleton, json_path || coalesce('.' || child.key, '[]'), child.value
    FROM nodes, LATERAL variant_explode(node) AS child
)
SELECT * FROM nodes LIMIT ALL
"""


def to_json_skeleton(json_col: str) -> Column:
    """Replace simple object values with placeholders, preserving paths and types. Malformed JSON stays malformed.

    Payloads have few distinct skeletons, so grouping by skeleton leaves little JSON to parse and traverse.
    """
    skeleton = F.col(json_col)
    for pattern, placeholder in _VALUE_PLACEHOLDERS.items():
        skeleton = F.regexp_replace(
            skeleton, _AFTER_KEY_PATTERN + pattern, f'":{placeholder}'
        )
    return skeleton.alias("skeleton")


def extract_json_paths(skeletons_df: DataFrame) -> DataFrame:
    """Recursively extract the distinct ``json_path`` and ``value_type`` pairs of each ``skeleton``.

    Paths look like ``$.data.experiments[].label``. Malformed text has only the path ``$``, of type ``malformed``.
    """
    roots_df = skeletons_df.select(
        "skeleton", parse_json_payload("skeleton", "variant").alias("node")
    )
    nodes_df = skeletons_df.sparkSession.sql(_PATH_TRAVERSAL_SQL, roots=roots_df)
    value_type = F.coalesce(get_json_type(F.col("node")), F.lit("malformed"))
    return nodes_df.select(
        "skeleton", "json_path", value_type.alias("value_type")
    ).distinct()
