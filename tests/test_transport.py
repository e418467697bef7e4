"""The HTTP transport with its connection replaced; no request leaves the machine."""

from __future__ import annotations

import io
import json
import urllib.error

import pytest

from slotcast.sources import fetch
from slotcast.sources.raw import land_raw, read_landed


class _Response(io.BytesIO):
    status = 200


def _transport(monkeypatch, answer):
    asked = []

    def urlopen(url, timeout):
        asked.append((url, timeout))
        return answer(url)
    monkeypatch.setattr(fetch.urllib.request, "urlopen", urlopen)
    return fetch.HttpTransport("https://forecasts.example.com/", "made-up-key", timeout=5), asked


def test_success_keeps_the_text(monkeypatch):
    transport, asked = _transport(monkeypatch, lambda url: _Response('{"a": "é"}'.encode()))
    assert transport("3h", 1.5, -2.0, 8) == (200, '{"a": "é"}')
    status, body = transport("daily", 1.5, -2.0, 8)
    assert status == 200 and json.loads(body) == '{"a": "é"}'
    assert asked[0] == ("https://forecasts.example.com/forecast?lat=1.5&lon=-2.0&appid=made-up-key", 5)
    assert "/forecast/daily?" in asked[1][0] and asked[1][0].endswith("cnt=8")


def test_an_error_status_keeps_its_text(monkeypatch):
    def fail(url):
        raise urllib.error.HTTPError(url, 429, "slow down", {}, io.BytesIO(b'{"cod": 429}'))
    assert _transport(monkeypatch, fail)[0]("3h", 0, 0, 8) == (429, '{"cod": 429}')


@pytest.mark.parametrize("error", [TimeoutError(), urllib.error.URLError("no route"), ConnectionResetError()])
def test_no_response_gives_nulls(monkeypatch, error):
    def fail(url):
        raise error
    assert _transport(monkeypatch, fail)[0]("3h", 0, 0, 8) == (None, None)


def test_fetched_rows_are_landed_by_the_task_that_fetched_them(spark, tmp_path):
    places = spark.createDataFrame([(i, 1.0, 2.0) for i in range(4)], "location_id long, lat double, lon double")
    rows = fetch.fetch(places, "3h", lambda feed, lat, lon, days: (200, "{}"), partitions=2)
    rows = rows.selectExpr("pull_id", "location_id", "fetched_at", "fetched_at as landed_at", "status", "body")
    land_raw(rows, str(tmp_path / "land"), "3h")
    landed = read_landed(spark, str(tmp_path / "land"))
    assert landed.count() == 4 and "made-up-key" not in str(landed.collect())
