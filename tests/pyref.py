"""Plain-Python versions of the ingest rules, used as brute-force checks.

They decode one response at a time with the standard `json` module and apply
the validity rules literally; the Spark jobs must give the same answers.
"""

from __future__ import annotations

import datetime as dt
import json

_EPOCH = dt.datetime(1970, 1, 1)


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _get(obj, path):
    for part in path.split("."):
        if not isinstance(obj, dict) or part not in obj:
            return None
        obj = obj[part]
    return obj


def _wall(epoch_seconds: int, offset: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(seconds=epoch_seconds + offset)


def _utc_seconds(instant: dt.datetime) -> int:
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return int((instant - _EPOCH).total_seconds() // 1)


_INT_3H = ["dt", "main.pressure", "main.sea_level", "main.grnd_level", "main.humidity",
           "clouds.all", "wind.deg", "visibility"]
_NUM_3H = ["main.temp", "main.feels_like", "main.temp_min", "main.temp_max", "wind.speed",
           "wind.gust", "pop"]


def _weather0(entry):
    w = entry.get("weather") if isinstance(entry, dict) else None
    if not isinstance(w, list) or not w or not isinstance(w[0], dict):
        return None
    return w[0]


def decode_3h(status, body, fetched_at, pull_id, slots=40):
    """(reason, rows) for one landed 3-hourly response."""
    if status is None:
        return "no_response", []
    if status != 200:
        return "http_status", []
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "bad_json", []
    items = obj.get("list")
    if not isinstance(items, list) or len(items) < slots:
        return "too_few_slots", []
    city = obj.get("city") if isinstance(obj.get("city"), dict) else {}
    if not _is_int(city.get("id")) or not _is_int(city.get("timezone")):
        return "invalid_field", []
    for x in items[:slots]:
        if not isinstance(x, dict):
            return "invalid_field", []
        if not all(_is_int(_get(x, p)) for p in _INT_3H):
            return "invalid_field", []
        if not all(_is_num(_get(x, p)) for p in _NUM_3H):
            return "invalid_field", []
        w0 = _weather0(x)
        if w0 is None or not isinstance(w0.get("main"), str) or not isinstance(
                w0.get("description"), str):
            return "invalid_field", []
    tz = city["timezone"]
    retrieval = _wall(_utc_seconds(fetched_at), tz)
    rows = []
    for x in items[:slots]:
        rain = _get(x, "rain.3h")
        w0 = _weather0(x)
        row = (city["id"], _wall(x["dt"], tz), float(x["main"]["temp"]),
               float(x["main"]["feels_like"]), float(x["main"]["temp_min"]),
               float(x["main"]["temp_max"]), x["main"]["pressure"], x["main"]["sea_level"],
               x["main"]["grnd_level"], x["main"]["humidity"], w0["main"], w0["description"],
               x["clouds"]["all"], float(x["wind"]["speed"]), x["wind"]["deg"],
               float(x["wind"]["gust"]), x["visibility"], float(x["pop"]),
               float(rain) if _is_num(rain) else 0.0, retrieval, pull_id)
        if row not in rows:
            rows.append(row)
    return None, rows


def decode_daily(status, body, fetched_at, pull_id, days=8):
    """(reason, rows) for one landed daily response, unwrapping a twice-encoded body."""
    if status is None:
        return "no_response", []
    if status != 200:
        return "http_status", []
    try:
        obj = json.loads(body) if body is not None else None
        if isinstance(obj, str):
            obj = json.loads(obj)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "bad_json", []
    items = obj.get("list")
    if not isinstance(items, list) or len(items) < days:
        return "too_few_days", []
    city = obj.get("city") if isinstance(obj.get("city"), dict) else {}
    if not _is_int(city.get("id")) or not _is_int(city.get("timezone")):
        return "invalid_field", []
    for x in items[:days]:
        if not isinstance(x, dict):
            return "invalid_field", []
        if not _is_int(_get(x, "dt")) or not _is_int(_get(x, "humidity")):
            return "invalid_field", []
        if not all(_is_num(_get(x, p)) for p in ["temp.day", "temp.night", "speed", "pop"]):
            return "invalid_field", []
        w0 = _weather0(x)
        if w0 is None or not isinstance(w0.get("description"), str):
            return "invalid_field", []
    tz = city["timezone"]
    retrieval = _wall(_utc_seconds(fetched_at), tz)
    rows = [(city["id"], _wall(x["dt"], tz), float(x["temp"]["day"]), float(x["temp"]["night"]),
             x["humidity"], float(x["speed"]), _weather0(x)["description"], float(x["pop"]),
             retrieval, pull_id) for x in items[:days]]
    return None, rows


def earliest_landings(records):
    """Keep the earliest-landed record of each pull_id from (pull_id, landed_at, ...) tuples."""
    best = {}
    for r in records:
        k = r["pull_id"]
        if k not in best or r["landed_at"] < best[k]["landed_at"]:
            best[k] = r
    return list(best.values())
