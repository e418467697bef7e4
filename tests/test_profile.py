"""Field profiles of made-up and of landed responses."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from slotcast.operators.profile import field_profile, json_fields
from slotcast.plans.profiles import payload_field_profile

SCHEMA = "pull_id long, location_id long, fetched_at timestamp, landed_at timestamp, status int, body string"


def test_types_paths_and_what_is_no_object():
    # Made-up responses.
    body = '{"a": 1.0, "b": [1, 2e3, null, {"C": "1"}], "a b": {}, "n": 12345678901234567890123, "t": true, "e": [[]], "a": -1}'
    assert json_fields(body) == {
        ("a", "number"): 1, ("a", "integer"): 1, ("b", "array"): 1, ("b[]", "integer"): 1, ("b[]", "number"): 1,
        ("b[]", "null"): 1, ("b[]", "object"): 1, ("b[].C", "string"): 1, ("a b", "object"): 1, ("n", "integer"): 1,
        ("t", "boolean"): 1, ("e", "array"): 1, ("e[]", "array"): 1}
    assert json_fields(json.dumps(body)) == json_fields(f" \n{body} ")
    for other in (None, "", "[1]", "1", "null", '{"a": NaN}', '{"a": 1', body + "x", body + body, json.dumps(json.dumps(body)),
                  '"text"', "<html>", '{"a":' * 200_000):
        assert json_fields(other) is None
    assert json_fields("{}") == {}


def test_a_pull_counts_as_it_first_landed(spark):
    at = [dt.datetime(2024, 3, 1, h, tzinfo=dt.timezone.utc) for h in range(6)]
    rows = [(1, 1, at[0], at[1], 200, '{"a": 1}'), (1, 1, at[0], at[1], 200, '{"a": 1}'), (1, 1, at[0], at[2], 200, '{"b": 1}'),
            (2, 1, at[3], at[4], 200, '{"a": 2}'), (3, 1, at[0], at[1], 500, '{"a": 3}'), (3, 1, at[0], at[2], 200, '{"c": 3}'),
            (4, 1, at[0], at[1], None, None), (5, 1, at[0], at[1], 200, None)]
    got = field_profile(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.path, r.json_type, r.pulls, r.occurrences) for r in got] == [("a", "integer", 2, 2)]
    assert (got[0].last_fetched - got[0].first_fetched).total_seconds() == 3 * 3600
    assert field_profile(spark.createDataFrame([], SCHEMA)).count() == 0


def _types(value, path=""):
    kinds = {str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number", dict: "object", list: "array"}
    for name, child in (value.items() if isinstance(value, dict) else [("[]", v) for v in value]):
        here = path + name if name == "[]" and isinstance(value, list) else f"{path}.{name}".lstrip(".")
        yield here, kinds[type(child)]
        if isinstance(child, (dict, list)):
            yield from _types(child, here)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_of_the_landed_responses(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    expected = defaultdict(lambda: [set(), 0, set()])
    for feed, table in (("3h", "forecast_pulls"), ("daily", "daily_pulls")):
        first = {}
        for r in spark.read.parquet(f"{base}/{table}.parquet").collect():
            if r.pull_id not in first or r.landed_at < first[r.pull_id].landed_at:
                first[r.pull_id] = r
        for r in first.values():
            try:
                value = json.loads(r.body or "")
                value = json.loads(value) if isinstance(value, str) else value
            except ValueError:
                continue
            if r.status == 200 and isinstance(value, dict):
                for path, kind in _types(value):
                    entry = expected[feed, path, kind]
                    entry[0].add(r.pull_id)
                    entry[1] += 1
                    entry[2].add(r.fetched_at)
    got = {(r.feed, r.path, r.json_type): (r.pulls, r.occurrences, r.first_fetched, r.last_fetched)
           for r in payload_field_profile(spark, base).collect()}
    assert got == {key: (len(pulls), n, min(at), max(at)) for key, (pulls, n, at) in expected.items()}
