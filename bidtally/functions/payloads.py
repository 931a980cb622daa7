"""JSON payload parsing using Spark's variant type.

Unlike ``from_json``, a variant cast nulls only the field with a type mismatch and preserves the other fields.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Randomized so that a payload cannot spoof the sentinel key.
_END_SENTINEL = f"end_{uuid.uuid4().hex[:12]}"


def parse_json_payload(text: Column | str, schema: str) -> Column:
    """Parse JSON text with the given schema. Keys are case-sensitive.

    Returns null unless the text is exactly one complete JSON value. Objects with duplicate keys are malformed.
    Spark's parser stops after the first value, so the text is wrapped in an array and followed by a sentinel. Finding
    the sentinel as the second element confirms that the parser consumed the whole text and found no trailing content.
    """
    document = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    )
    valid_docs = F.filter(
        F.array(document),
        lambda doc: F.try_variant_get(doc, f"$[1].{_END_SENTINEL}", "boolean"),
    )
    return F.try_variant_get(F.get(valid_docs, 0), "$[0]", schema)


def variant_to_nonblank_string(value: Column) -> Column:
    """Return a variant's text if it is a JSON string with at least one non-space character, otherwise null."""
    text = value.try_cast("string")
    return F.when((F.schema_of_variant(value) == "STRING") & (F.trim(text) != ""), text)


def variant_to_decimal(value: Column) -> Column:
    """Cast a variant to decimal, or null if it is not a JSON number. Values that overflow become +/-10^17."""
    overflow_value = F.signum(value.try_cast("double")).cast("bigint") * 10**17
    number = F.coalesce(
        value.try_cast("decimal(38,20)"), overflow_value.cast("decimal(38,20)")
    )
    return F.when(get_json_type(value) == "number", number)


def get_json_type(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, boolean, null or number. SQL NULL input returns NULL."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    json_type_by_prefix = F.expr(
        "map('OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null',"
        " 'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"
    )
    return F.try_element_at(json_type_by_prefix, type_prefix)
