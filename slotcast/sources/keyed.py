"""The current-forecast table: one row per slot, its newest vintage.

Each slot date has a folder of versions, and a small manifest says which version
of each date counts. A merge writes new versions of the dates that its rows
touch and then a new manifest; all other dates keep their files. Readers go by
the newest complete manifest, so they see the table before or after a merge, and
one that fails changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.maintenance import merge_current
from slotcast.schemas import HISTORY, HISTORY_COLUMNS
from slotcast.sources.history import PARTITION, current_version, with_slot_date, write_version

_MANIFEST = "slot_date date, version string"


def _manifest(spark: SparkSession, table_dir: str) -> dict[dt.date, str]:
    path = current_version(spark, f"{table_dir}/manifest")
    return dict(map(tuple, spark.read.schema(_MANIFEST).parquet(path).collect())) if path else {}


def _read(spark: SparkSession, table_dir: str, versions: dict[dt.date, str]) -> DataFrame:
    paths = [f"{table_dir}/data/{version}/{PARTITION}={day}" for day, version in sorted(versions.items())]
    return spark.read.schema(HISTORY).parquet(*paths) if paths else spark.createDataFrame([], HISTORY)


def read_keyed(spark: SparkSession, table_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """The table as of its last complete merge, or only its slots of some dates."""
    versions = _manifest(spark, table_dir)
    if days is not None:
        versions = {day: v for day, v in versions.items() if day in days}
    return _read(spark, table_dir, versions)


def merge_rows(spark: SparkSession, table_dir: str, rows: DataFrame) -> None:
    """Bring the slots of `rows` up to date; rows older than what is there change nothing.

    One merge at a time; merging the same rows again gives the same table.
    `rows` is read twice, so costly ones should come from a stored table.
    """
    days = [r[0] for r in rows.select(F.to_date("dates")).distinct().collect()]
    if not days:
        return
    versions = _manifest(spark, table_dir)
    touched = {day: v for day, v in versions.items() if day in set(days)}
    merged = merge_current(_read(spark, table_dir, touched), rows)
    version = uuid.uuid4().hex
    (with_slot_date(merged.select(*HISTORY_COLUMNS)).hint("rebalance", PARTITION)
     .write.partitionBy(PARTITION).parquet(f"{table_dir}/data/{version}"))
    listed = spark.createDataFrame(sorted({**versions, **dict.fromkeys(days, version)}.items()), _MANIFEST)
    write_version(listed.coalesce(1), f"{table_dir}/manifest", partition_by=None)
