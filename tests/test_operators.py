from __future__ import annotations

import json
from random import Random

import pyarrow as pa
import pytest
from bidtally.operators.checks import (
    FATAL,
    WARNING,
    Check,
    CheckFailed,
    enforce_checks,
    key_violations,
    reconcile_totals,
)
from bidtally.operators.components import find_connected_components
from bidtally.operators.json_paths import to_json_skeleton, extract_json_paths
from bidtally.operators.merges import merge_additive
from tests.building import at
from tests.comparing import assert_same_rows

EARLIER = "2024-04-01T01:00:00"
LATER = "2024-04-01T02:00:00"


@pytest.mark.parametrize(
    ("null_safe", "null_key_rows"),
    [(True, [(LATER, None, 8)]), (False, [(EARLIER, None, 5), (LATER, None, 3)])],
)
def test_additive_merge(spark, null_safe, null_key_rows):
    def make_totals(tag: str, value: int, unique_key: str):
        return spark.sql(
            f"SELECT '{tag}' AS etl_batch_tag, explode(array('both', '{unique_key}', NULL)) AS key, {value}L AS n"
        )

    merged = merge_additive(
        make_totals(EARLIER, 5, "old"),
        make_totals(LATER, 3, "new"),
        ["key"],
        ["n"],
        null_safe,
    )
    assert_same_rows(
        merged,
        [(LATER, "both", 8), (EARLIER, "old", 5), (LATER, "new", 3), *null_key_rows],
    )


def test_reconciliation_reports_mismatched_totals_and_missing_keys(spark):
    source = spark.sql(
        "VALUES ('same', 1), ('same', 2), ('off', 100), (NULL, 5), ('lost', 1) AS t (key, n)"
    )
    output = spark.sql("VALUES ('same', 3), ('off', 75), (NULL, 5) AS t (key, n)")
    missing_key_row = ("lost", "n", 1, 0, -1)
    assert_same_rows(
        reconcile_totals(source, output, ["key"], ["n"]),
        [missing_key_row, ("off", "n", 100, 75, -25)],
    )
    assert_same_rows(
        reconcile_totals(source, output, ["key"], ["n"], tolerance=0.25),
        [missing_key_row],
    )


def test_reconciliation_detects_difference_in_last_decimal_place(spark):
    source, output = (
        spark.sql(f"SELECT 1 AS key, {amount} AS n")
        for amount in ("1.0000000001", "1.0000000002")
    )
    assert reconcile_totals(source, output, ["key"], ["n"]).count() == 1


def test_only_fatal_checks_raise(spark):
    df = spark.sql("VALUES (1, 'a'), (1, 'a'), (1, NULL), (2, 'a') AS t (day, key)")
    violations = key_violations(df, ["day", "key"])
    empty_df = key_violations(df.filter("day = 2"), ["day", "key"])
    (warning,) = enforce_checks(
        [Check("keys", WARNING, violations), Check("clean", FATAL, empty_df)], "day"
    )
    assert (warning.check, warning.period, warning.count) == ("keys", 1, 2)
    with pytest.raises(CheckFailed, match="keys has 2 violation"):
        enforce_checks([Check("keys", FATAL, violations)], "day")


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(7)
    nodes = rng.sample(range(10_000), 1200)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:700]),
    ]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(300)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    roots = find_connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    )
    assert_same_rows(
        roots,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def walk_json(value, path: str = "$"):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk_json(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from walk_json(element, f"{path}[]")


def paths_in(text: str) -> set[tuple[str, str]]:
    try:
        return set(walk_json(json.loads(text)))
    except ValueError:
        return {("$", "malformed")}


def test_skeleton_paths_match_json_parser_on_corrupted_input(spark):
    # Synthetic JSON, deliberately corrupted at every position by truncating it or deleting or inserting a character.
    doc = r'{"a":"x","b1":-1.5e3,"c":["y", "z"],"d":[":","k\":1,",{"e":"é"}],"f\":":10,"g":{"h":[null,true]}}'
    texts = {"[" * 12 + "]" * 12}
    for offset in range(len(doc) + 1):
        head, tail = doc[:offset], doc[offset:]
        texts |= {
            head,
            head + tail[1:],
            *(head + char + tail for char in '"\\0.,:} \t'),
        }
    df = spark.createDataFrame(pa.table({"text": sorted(texts)})).select(
        "text", to_json_skeleton("text")
    )
    paths_df = df.join(
        extract_json_paths(df.select("skeleton").distinct()), "skeleton"
    ).drop("skeleton")
    assert_same_rows(
        paths_df, [(text, *path) for text in texts for path in paths_in(text)]
    )
