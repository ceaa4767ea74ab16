"""Which fields and types the feed's documents carry, to notice changes of the feed before documents are rejected."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sources import tables


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def json_fields(body: str | None) -> Counter[tuple[str, str]]:
    """How often each (path, type) occurs among the values of a JSON text; empty if it is none.

    A path joins the names that lead to a value by dots, with ``[]`` for an
    element of a list; that of the whole document is empty. A name given
    twice in one object counts twice. A text that is nested too deeply to be
    parsed counts as no JSON.
    """
    found: Counter[tuple[str, str]] = Counter()
    try:
        # Objects become tuples of their fields, which lists can't be mistaken for.
        document = json.loads(body or "", object_pairs_hook=tuple, parse_float=Decimal, parse_int=Decimal, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return found
    left = [(None, document)]
    while left:
        path, value = left.pop()
        if isinstance(value, tuple):
            kind = "object"
            left.extend((name if path is None else f"{path}.{name}", field) for name, field in value)
        elif isinstance(value, list):
            kind = "array"
            left.extend((f"{path or ''}[]", element) for element in value)
        elif isinstance(value, Decimal):
            kind = "integer" if value == value.to_integral_value() else "number"
        else:
            kind = {str: "string", bool: "boolean"}.get(type(value), "null")
        found[path or "", kind] += 1
    return found


_FIELDS = "array<struct<path: string, type: string, occurrences: bigint>>"
_FIELDS_ARROW = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string()), ("occurrences", pa.int64())]))


def _with_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Half of a surrogate pair can be written in JSON but not in a column.
        fields = [[(path.encode("utf-8", "replace").decode(), kind, n) for (path, kind), n in json_fields(body.as_py()).items()]
                  for body in batch.column("body")]
        yield pa.record_batch([*batch.columns[:-1], pa.array(fields, _FIELDS_ARROW)], ["fetch_id", "network", "fetched_at", "fields"])


def feed_field_inventory(fetches: DataFrame) -> DataFrame:
    """Per network, path and type: documents and occurrences, and when first and last seen.

    Each body is reduced to its counts where it is read, so that bodies are
    never shuffled. Copies of a fetch count once.
    """
    rows = fetches.select("fetch_id", "network", "fetched_at", "body")
    counted = rows.mapInArrow(_with_fields, f"fetch_id long, network string, fetched_at timestamp, fields {_FIELDS}")
    once = counted.groupBy("fetch_id").agg(F.min(F.struct("network", "fetched_at", "fields")).alias("fetch"))
    return (once.select("fetch.network", "fetch.fetched_at", F.inline("fetch.fields"))
            .groupBy("network", "path", "type")
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("occurrences").alias("occurrences"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))


#: Holds for names without quotes, dots or brackets.
FEED_FIELD_INVENTORY_SQL = r"""
WITH fetches AS (SELECT DISTINCT ON (fetch_id) fetch_id, network, timezone('UTC', fetched_at) AS fetched, body FROM feed_fetches WHERE json_valid(body)),
found AS (
    SELECT f.fetch_id, f.network, f.fetched, regexp_replace(regexp_replace(replace(t.fullkey, '"', ''), '\[\d+\]', '[]', 'g'), '^\$\.?', '') AS path,
           CASE WHEN t.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(t.type) WHEN t.type = 'VARCHAR' THEN 'string'
                WHEN t.type = 'DOUBLE' AND CAST(t.atom AS DOUBLE) <> trunc(CAST(t.atom AS DOUBLE)) THEN 'number' ELSE 'integer' END AS type
    FROM fetches f, json_tree(f.body) t)
SELECT network, path, type, count(DISTINCT fetch_id) AS documents, count(*) AS occurrences, min(fetched) AS first_seen, max(fetched) AS last_seen
FROM found GROUP BY ALL
"""


def feed_field_inventory_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return feed_field_inventory(tables.read_feed_fetches(spark, dataset_dir))
