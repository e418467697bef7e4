"""Monitoring of the landed API responses: fetch outcomes, landing delays,
late landings, and what the payloads themselves say about their city.

Landed rows carry ~18 KB bodies. Jobs that only need the envelope columns
project the body away before any shuffle; repeated landings are removed on
the envelope (a pull_id and landed_at fix a landed row, body included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotcast.functions.json import decode
from slotcast.functions.time import utc_date

ENVELOPE = ["pull_id", "location_id", "fetched_at", "landed_at", "status"]

# The `city` block of a 3-hourly response, typed as the ingest types it.
_CITY = T.StructType([T.StructField("city", T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("coord", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
    T.StructField("country", T.StringType()),
    T.StructField("timezone", T.IntegerType()),
]))])


def distinct_landings(pulls: DataFrame) -> DataFrame:
    """Landed rows without repeats, envelope columns only."""
    return pulls.select(*ENVELOPE).dropDuplicates()


def lag_seconds() -> F.Column:
    """Seconds from fetch to landing, with fractions."""
    return (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)


def fetch_status_daily(pulls: DataFrame) -> DataFrame:
    """Landings and distinct pulls per UTC fetch day and HTTP status (null included)."""
    return distinct_landings(pulls).groupBy(
        utc_date("fetched_at").alias("fetch_date"), "status"
    ).agg(F.count(F.lit(1)).alias("landings"), F.countDistinct("pull_id").alias("pulls"))


def landing_lag_daily(pulls: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per UTC landing day: landings, landings later than the threshold, longest delay."""
    lag = lag_seconds()
    return distinct_landings(pulls).groupBy(utc_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("landings"),
        F.count(F.when(lag > F.lit(late_after_seconds), True)).alias("late_landings"),
        F.max(lag).alias("max_lag_seconds"),
    )


def landing_lag_percentiles(pulls: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of landing delay per UTC landing day."""
    q = F.percentile_approx(lag_seconds(), [0.5, 0.9], accuracy)
    out = distinct_landings(pulls).groupBy(utc_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("landed_date", "n", F.col("_q")[0].alias("p50_lag"),
                      F.col("_q")[1].alias("p90_lag"))


def locations_per_day(pulls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct locations successfully fetched per UTC fetch day."""
    return pulls.where(F.col("status") == 200).groupBy(
        utc_date("fetched_at").alias("fetch_date")
    ).agg(F.approx_count_distinct("location_id", rsd).cast("double").alias("approx_locations"))


def late_landings(pulls: DataFrame, history: DataFrame, min_lag_hours: float = 24.0) -> DataFrame:
    """Landings more than `min_lag_hours` after their fetch, and whether history has the pull.

    The late landings are few; history's pull ids are first reduced to those
    that match one (a semi join the planner can broadcast), so the flag costs
    a scan of one column rather than a shuffle of the history.
    """
    lag_h = lag_seconds() / F.lit(3600.0)
    late = (pulls.select("pull_id", "location_id", "fetched_at", "landed_at")
            .where(lag_h > F.lit(min_lag_hours))
            .dropDuplicates(["pull_id", "landed_at"])
            .withColumn("lag_hours", lag_h))
    loaded = (history.select("pull_id").join(late.select("pull_id"), "pull_id", "left_semi")
              .distinct().withColumn("in_history", F.lit(True)))
    return late.join(loaded, "pull_id", "left").select(
        "pull_id", "location_id", "fetched_at", "landed_at", "lag_hours",
        F.coalesce(F.col("in_history"), F.lit(False)).alias("in_history"))


def city_blocks(pulls: DataFrame) -> DataFrame:
    """Successful responses that are JSON objects with an integer city.id, with their city block."""
    parsed = pulls.where("status = 200").select(*ENVELOPE, decode("body", _CITY).alias("_j"))
    return parsed.where(F.col("_j.city.id").isNotNull()).select(
        *ENVELOPE, F.col("_j.city").alias("city"))


def payload_location_mismatch(pulls: DataFrame) -> DataFrame:
    """Responses whose payload names another city than the one requested."""
    blocks = city_blocks(pulls)
    return (blocks.where(F.col("city.id") != F.col("location_id"))
            .select("pull_id", "location_id", F.col("city.id").alias("city_id"))
            .distinct())


def location_catalogue(pulls: DataFrame) -> DataFrame:
    """One row per city.id from its most recently fetched response."""
    blocks = city_blocks(pulls)
    agg = blocks.groupBy(F.col("city.id").alias("location_id")).agg(
        F.max_by("city", F.struct("fetched_at", "pull_id")).alias("_c"),
        F.countDistinct("pull_id").alias("pulls"),
    )
    return agg.select(
        "location_id",
        F.col("_c.name").alias("name"),
        F.col("_c.country").alias("country_code"),
        F.col("_c.coord.lat").alias("lat"),
        F.col("_c.coord.lon").alias("lon"),
        F.col("_c.timezone").alias("timezone"),
        "pulls",
    )


def rejection_reasons_daily(rejected: DataFrame) -> DataFrame:
    """Rejected pulls per UTC fetch day and reason."""
    return rejected.groupBy(utc_date("fetched_at").alias("fetch_date"), "reason").agg(
        F.count(F.lit(1)).alias("pulls"))
