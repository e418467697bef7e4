"""Jobs that write: raw landing, history ingest and loads, compaction, the
current-forecast merge and report exports.

Output paths are arguments; when omitted, each run writes under a new folder
in the session's shared checkpoint directory. Each job returns the table it
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotcast.operators import ingest as I
from slotcast.operators.maintenance import archive, compact, repaired, unseen_rows
from slotcast.plans import reports
from slotcast.plans.session import run_dir
from slotcast.schemas import DAILY, HISTORY_COLUMNS
from slotcast.sources import csvio, raw
from slotcast.sources.history import (
    append_daily,
    append_history,
    read_current,
    read_daily,
    read_history,
    with_slot_date,
    write_version,
)
from slotcast.sources.keyed import merge_rows, read_keyed
from slotcast.sources.pulls import FEED_3H, append_pulls, finish_all
from slotcast.sources.tables import Tables


def land_raw_payloads(spark: SparkSession, base_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land both feeds' fetch results as raw files and read them back."""
    t = Tables(spark, base_dir)
    landing_dir = landing_dir or run_dir(spark, "landing")
    raw.land_raw(t.pulls, landing_dir, "3h")
    raw.land_raw(t.daily_pulls, landing_dir, "daily")
    return raw.read_landed(spark, landing_dir)


def _staged_decode(spark: SparkSession, decoded: DataFrame, staging: str) -> DataFrame:
    """Write the decoded pulls once, so rows and rejections come from one decode."""
    decoded.write.mode("errorifexists").parquet(staging)
    return spark.read.parquet(staging)


def ingest_3h(spark: SparkSession, pulls: DataFrame, history_path: str, quarantine_path: str,
              staging: str) -> None:
    """Decode landed 3-hourly pulls, append valid rows to history and rejected
    pulls, with reasons, to the quarantine table."""
    decoded = _staged_decode(spark, I.earliest_landing(I.decode_3h(pulls)), staging)
    append_history(I.valid_rows(decoded, HISTORY_COLUMNS), history_path)
    I.rejected(decoded).write.mode("append").parquet(quarantine_path)


def ingest_3h_history(spark: SparkSession, base_dir: str, history_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Ingest the landed 3-hourly pulls into a history table and return its rows."""
    out = run_dir(spark, "ingest_3h")
    history_path = history_path or f"{out}/history"
    quarantine_path = quarantine_path or f"{out}/rejected"
    ingest_3h(spark, Tables(spark, base_dir).pulls, history_path, quarantine_path,
              f"{out}/decoded")
    return read_history(spark, history_path).select(*HISTORY_COLUMNS)


def ingest_daily_forecasts(spark: SparkSession, base_dir: str, daily_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Ingest the landed daily pulls into a clean daily table and return its rows."""
    out = run_dir(spark, "ingest_daily")
    daily_path = daily_path or f"{out}/daily"
    quarantine_path = quarantine_path or f"{out}/rejected"
    pulls = Tables(spark, base_dir).daily_pulls
    decoded = _staged_decode(spark, I.earliest_landing(I.decode_daily(pulls)), f"{out}/decoded")
    append_daily(I.valid_rows(decoded, DAILY.fieldNames()), daily_path)
    I.rejected(decoded).write.mode("append").parquet(quarantine_path)
    return read_daily(spark, daily_path).select(*DAILY.fieldNames())


def load_history_from_csv(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write history as a clean CSV, bulk-load it by position, return the loaded rows."""
    out = out or run_dir(spark, "csv_load")
    csvio.write_clean(Tables(spark, base_dir).history, f"{out}/clean_csv")
    csvio.load_history(spark, f"{out}/clean_csv", f"{out}/history")
    return read_history(spark, f"{out}/history").select(*HISTORY_COLUMNS)


def load_clean_csv_without_pull_id(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write history as a clean CSV of 20 columns, without pull ids, bulk-load it, return the loaded rows.

    The load derives each row's pull id from the row, so repeated loads stay
    recognisable as copies.
    """
    out = out or run_dir(spark, "csv_load")
    csvio.write_clean(Tables(spark, base_dir).history, f"{out}/clean_csv", csvio.HISTORY_FILE.fieldNames())
    csvio.load_history(spark, f"{out}/clean_csv", f"{out}/history", pull_ids=False)
    return read_history(spark, f"{out}/history").select(*HISTORY_COLUMNS)


def export_clean_daily_csv(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Export the clean daily rows as a CSV of nine columns and read it back."""
    out = out or f"{run_dir(spark, 'daily_csv')}/clean_csv"
    daily = I.ingest_daily(Tables(spark, base_dir).daily_pulls)[0]
    csvio.write_clean(daily, out, csvio.DAILY_FILE.fieldNames())
    return csvio.read_clean(spark, out, csvio.DAILY_FILE)


def compact_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rewrite history without repeated loads as a new version, current once complete."""
    table_dir = table_dir or run_dir(spark, "compact")
    rows = compact(Tables(spark, base_dir).history).withColumn("slot_date", F.to_date("dates"))
    write_version(rows, table_dir)
    return read_current(spark, table_dir).select(*HISTORY_COLUMNS)


def archive_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write one vintage per slot and morning as an archive table of its own and return it."""
    table_dir = table_dir or run_dir(spark, "archive")
    rows = archive(Tables(spark, base_dir).history).withColumn("slot_date", F.to_date("dates"))
    write_version(rows, table_dir)
    return read_current(spark, table_dir).select(*HISTORY_COLUMNS)


def repair_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Restore what crashed or faulty loads did to the history, from the responses as they landed.

    The repaired history is a new version, which readers use once it is complete.
    """
    t = Tables(spark, base_dir)
    out = run_dir(spark, "repair")
    table_dir = table_dir or f"{out}/history"
    decoded = _staged_decode(spark, I.earliest_landing(I.decode_3h(t.pulls)), f"{out}/decoded")
    write_version(with_slot_date(repaired(t.history, I.valid_rows(decoded, HISTORY_COLUMNS))), table_dir)
    return read_current(spark, table_dir).select(*HISTORY_COLUMNS)


def append_new_pulls(spark: SparkSession, history_path: str, pulls: DataFrame,
                     quarantine_path: str, staging: str) -> None:
    """Append to history only the pulls that it does not hold in full yet."""
    decoded = _staged_decode(spark, I.earliest_landing(I.decode_3h(pulls)), staging)
    append_pulls(decoded, FEED_3H, history_path, quarantine_path)


def dedupe_history_append(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Compact the history, append the landed pulls it lacks, return the table."""
    t = Tables(spark, base_dir)
    out = run_dir(spark, "append")
    table_dir = table_dir or f"{out}/history"
    rows = compact(t.history).withColumn("slot_date", F.to_date("dates"))
    path = write_version(rows, table_dir)
    finish_all(read_history(spark, path), path)
    append_new_pulls(spark, path, t.pulls, f"{out}/rejected", f"{out}/decoded")
    return read_history(spark, path).select(*HISTORY_COLUMNS)


def upsert_current_forecasts(spark: SparkSession, base_dir: str,
                             table_dir: str | None = None) -> DataFrame:
    """Build the keyed current-forecast table from history, merge the landed
    pulls not yet in history, and return the merged table."""
    t = Tables(spark, base_dir)
    table_dir = table_dir or run_dir(spark, "current")
    merge_rows(spark, table_dir, t.history)
    merge_pulls(spark, table_dir, t.pulls, t.history)
    return read_keyed(spark, table_dir).select(*HISTORY_COLUMNS)


def merge_pulls(spark: SparkSession, table_dir: str, pulls: DataFrame, history: DataFrame) -> None:
    """Merge landed pulls into the current-forecast table, rewriting only the slot dates they touch."""
    new_rows = unseen_rows(I.ingest_3h(pulls)[0], history)
    staged = run_dir(spark, "merge")
    new_rows.write.parquet(staged)
    merge_rows(spark, table_dir, spark.read.parquet(staged))


OUTLOOK_EXPORT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("temperature", T.DecimalType(8, 2)),
    T.StructField("feels_like", T.DecimalType(8, 2)),
    T.StructField("pop", T.DecimalType(8, 2)),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DecimalType(8, 2)),
    T.StructField("weather_description", T.StringType()),
    T.StructField("cloudiness", T.IntegerType()),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("dates", T.TimestampNTZType()),
    T.StructField("retrieval_time", T.TimestampNTZType()),
])

TODAY_EXPORT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("temperature", T.DecimalType(8, 2)),
    T.StructField("weather_description", T.StringType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("dates", T.TimestampNTZType()),
    T.StructField("retrieval_time", T.TimestampNTZType()),
])


def export_report_csv(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Export both reports as CSV files and read the outlook file back."""
    out = out or run_dir(spark, "export")
    csvio.export_report(reports.today_report(spark, base_dir), f"{out}/today")
    csvio.export_report(reports.outlook_report(spark, base_dir), f"{out}/outlook")
    return csvio.read_report(spark, f"{out}/outlook", OUTLOOK_EXPORT)
