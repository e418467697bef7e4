"""Fetch forecasts for every location from the forecast service.

The request runs on the executors, one call per location, through
`mapInPandas`; the number of partitions caps how many calls are in flight,
so it doubles as the rate limit. A failed call becomes a row with a null
status (no response) or the service's status and error text, never a
failed job. Fetch results are landed at once (see `fetch_and_land`):
recomputing an unlanded fetch would call the service again.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotcast.sources.raw import land_raw

# A transport takes (feed, lat, lon, days) and returns (status, body text).
Transport = Callable[[str, float, float, int], tuple]

FETCHED = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


class HttpTransport:
    """GET requests to the forecast service.

    The API key is configuration: it is sent with each request and kept out of
    every stored URL, row and log line.
    """

    def __init__(self, base_url: str, api_key: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.timeout = timeout

    def __call__(self, feed: str, lat: float, lon: float, days: int) -> tuple:
        path = "forecast" if feed == "3h" else "forecast/daily"
        params = {"lat": lat, "lon": lon, "appid": self.api_key}
        if feed == "daily":
            params["cnt"] = days
        url = f"{self.base_url}/{path}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                text = resp.read().decode("utf-8", errors="replace")
                if feed == "daily":
                    # The daily feed is landed as the JSON text of the body.
                    text = json.dumps(text)
                return resp.status, text
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def _caller(feed: str, transport: Transport, days: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for loc, lat, lon in zip(pdf["location_id"], pdf["lat"], pdf["lon"]):
                try:
                    status, body = transport(feed, float(lat), float(lon), days)
                except Exception:
                    status, body = None, None
                out.append((int(loc), dt.datetime.now(dt.timezone.utc), status, body))
            yield pd.DataFrame(out, columns=["location_id", "fetched_at", "status", "body"]).astype(
                {"status": "Int32"})
    return run


def fetch(locations: DataFrame, feed: str, transport: Transport, days: int = 8,
          partitions: int | None = None) -> DataFrame:
    """One fetch per location: pull_id, location_id, fetched_at, status, body.

    `pull_id` is a hash of location, fetch time and body, so each fetch gets
    its own id. The result is not deterministic; land it before using it.
    """
    locs = locations.select("location_id", "lat", "lon")
    if partitions:
        locs = locs.repartition(partitions)
    fetched = locs.mapInPandas(_caller(feed, transport, days), FETCHED)
    return fetched.select(
        F.xxhash64("location_id", "fetched_at", "body").alias("pull_id"),
        "location_id", "fetched_at", "status", "body")


def fetch_and_land(locations: DataFrame, feed: str, transport: Transport, landing_dir: str,
                   days: int = 8, partitions: int | None = None) -> None:
    """Fetch every location once and append the responses to the raw landing."""
    rows = fetch(locations, feed, transport, days, partitions).withColumn(
        "landed_at", F.current_timestamp())
    land_raw(rows.select("pull_id", "location_id", "fetched_at", "landed_at", "status", "body"),
             landing_dir, feed)
