"""Profiles JSON responses of unknown shape: which fields occur, of which types, and since when.

Each response is walked once, where it is read, without a declared schema, and
shrinks to a short list of its fields. Only these lists are shuffled.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = "array<struct<path: string, json_type: string, occurrences: long>>"
_FIELDS_ARROW = pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string()), ("occurrences", pa.int64())]))
_TYPES = {str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number", tuple: "object", list: "array"}


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


#: Objects become tuples of their pairs, which keeps repeated keys apart. Only the type of a number matters.
_DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=lambda digits: 0, parse_constant=_not_json)


def json_fields(text: str | None) -> Counter[tuple[str, str]] | None:
    """How often each path and type occurs in a JSON object, or None if the text isn't one.

    A JSON string is decoded once more first. Objects nested too deeply for the
    decoder (some thousand levels) count as none.
    """
    try:
        value = _DECODER.decode(text or "")
        if isinstance(value, str):
            value = _DECODER.decode(value)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, tuple):
        return None
    found: Counter[tuple[str, str]] = Counter()
    waiting: list[tuple[str, tuple | list]] = [("", value)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, tuple):
            below = [(f"{path}.{key}" if path else key, child) for key, child in value]
        else:
            below = [(f"{path}[]", child) for child in value]
        for name, child in below:
            found[name, _TYPES[type(child)]] += 1
            if isinstance(child, (tuple, list)) and child:
                waiting.append((name, child))
    return found


def _listed(bodies: pa.Array) -> pa.Array:
    rows = []
    for body in bodies:
        fields = json_fields(body.as_py())
        rows.append(None if fields is None else [
            {"path": path, "json_type": kind, "occurrences": n} for (path, kind), n in sorted(fields.items())])
    return pa.array(rows, _FIELDS_ARROW)


def field_profile(pulls: DataFrame) -> DataFrame:
    """`path, json_type, pulls, occurrences, first_fetched, last_fetched` of every field of landed responses.

    A pull counts as it first landed, and only if that was a success with a JSON
    object. Paths join keys by dots and mark list elements by `[]`.
    """
    fields = F.arrow_udf(_listed, FIELDS)(F.when(F.col("status") == 200, F.col("body")))
    first = F.min_by(F.struct("fields", "fetched_at"), "landed_at").alias("first")
    return (pulls.select("pull_id", "landed_at", "fetched_at", fields.alias("fields"))
            .groupBy("pull_id").agg(first)
            .select("first.fetched_at", F.inline("first.fields"))
            .groupBy("path", "json_type").agg(
                F.count("*").alias("pulls"), F.sum("occurrences").alias("occurrences"),
                F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched")))
