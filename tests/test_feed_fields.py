"""Fields of feed documents against a DuckDB statement and small documents made up for the test."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, dataset, rows_of_duckdb, rows_of_spark
from stationflow.plans import feed_fields


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inventory_matches_its_duckdb_statement(spark, scale):
    want = rows_of_duckdb(feed_fields.FEED_FIELD_INVENTORY_SQL, dataset(scale), ("feed_fetches",))
    assert want
    assert_same_rows(rows_of_spark(feed_fields.feed_field_inventory_job(spark, dataset(scale))), want)


@pytest.mark.parametrize(("body", "want"), [
    (None, {}), ("", {}), ("<html>", {}), ("NaN", {}), ("[1", {}), ("[" * 200_000 + "]" * 200_000, {}),
    ("null", {("", "null"): 1}),
    ("[[1, 2.5], 12.0, 1e400]", {("", "array"): 1, ("[]", "array"): 1, ("[][]", "integer"): 1, ("[][]", "number"): 1, ("[]", "integer"): 2}),
    ('{"a": {"b c": [true, null]}, "": "x"}', {("", "object"): 1, ("", "string"): 1, ("a", "object"): 1, ("a.b c", "array"): 1, ("a.b c[]", "boolean"): 1, ("a.b c[]", "null"): 1}),
])
def test_paths_and_types(body, want):
    assert feed_fields.json_fields(body) == want
