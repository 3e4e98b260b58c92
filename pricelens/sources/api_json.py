"""Saved JSON product-list responses: one row per product object.

Spark's JSON functions normalise numbers (``1.50`` becomes ``1.5``), but the
feed must keep every value exactly as the chain wrote it, so bodies are parsed
inside tasks with the standard library, numbers kept as their source text.
Each batch row is parsed on its own; the work is spread over Spark partitions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBJECT_SCHEMA = (
    "batch_id bigint, chain_name string, fetched_at timestamp, position int, "
    "fields map<string,string>, kinds map<string,string>, error string"
)
_COLUMNS = ["batch_id", "chain_name", "fetched_at", "position", "fields", "kinds", "error"]

# Objects are handed back to Spark in slices of this many records: parsed, they take many times the room of their text.
CHUNK = 1_000


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, _Number):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _json(value) -> str:
    """JSON text of a nested value, numbers as they were written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, list):
        return f"[{', '.join(map(_json, value))}]"
    if isinstance(value, dict):
        return "{" + ", ".join(f"{_json(k)}: {_json(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return str(value)
    return _json(value)


def _parse_body(body: str):
    """(fields, kinds) of each object of a body, or an error text when it is not a JSON array of objects."""
    try:
        doc = json.loads(body, parse_float=_Number, parse_int=_Number)
        if not isinstance(doc, list) or not all(isinstance(item, dict) for item in doc):
            return None, "not_an_array_of_objects"
        return [({k: _text(v) for k, v in item.items()}, {k: _kind(v) for k, v in item.items()}) for item in doc], None
    except Exception as exc:  # bodies come from outside; one nested too deeply, say, is no reason to stop
        return None, f"unparsable: {exc.__class__.__name__}"


def _records(pdf: pd.DataFrame) -> Iterator[tuple]:
    """The rows of :data:`OBJECT_SCHEMA` for a few bodies, one body parsed at a time."""
    for batch_id, chain_name, fetched_at, body in zip(pdf["batch_id"], pdf["chain_name"], pdf["fetched_at"], pdf["body"]):
        items, error = _parse_body(body)
        if error is not None:
            yield batch_id, chain_name, fetched_at, None, None, None, error
            continue
        for pos, item in enumerate(items):
            yield batch_id, chain_name, fetched_at, pos, *item, None


def _explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        records = _records(pdf)
        while rows := list(islice(records, CHUNK)):
            yield pd.DataFrame(rows, columns=_COLUMNS)


def read_api_objects(api_batches: DataFrame) -> DataFrame:
    """Objects of every batch body, plus one row with ``error`` set per body that does not parse."""
    return api_batches.select("batch_id", "chain_name", "fetched_at", "body").mapInPandas(_explode, OBJECT_SCHEMA)


def api_rejects(objects: DataFrame) -> DataFrame:
    """Reject rows for the bodies among :func:`read_api_objects` output that are not a JSON array of objects."""
    return objects.where(F.col("error").isNotNull()).select(
        F.concat(F.lit("api_batches/"), F.col("batch_id").cast("string")).alias("path"),
        F.lit(None).cast("string").alias("member"),
        F.lit("unparsable").alias("reason"),
    )
