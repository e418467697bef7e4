"""Read the feed's tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the feed, stored as `<base_dir>/<name>.parquet`.

    The schema is declared, not taken from the files, so every reader sees
    the same types and column pruning and filter pushdown reach the scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables under one folder: `Tables(spark, d).history`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def history(self) -> DataFrame:
        return self["forecast_history"]

    @property
    def pulls(self) -> DataFrame:
        return self["forecast_pulls"]

    @property
    def daily_pulls(self) -> DataFrame:
        return self["daily_pulls"]

    @property
    def users(self) -> DataFrame:
        return self["user_detail"]

    @property
    def user_locations(self) -> DataFrame:
        return self["user_location"]

    @property
    def locations(self) -> DataFrame:
        return self["locations"]

    @property
    def location_offsets(self) -> DataFrame:
        return self["location_offsets"]

    @property
    def recipients(self) -> DataFrame:
        return self["recipients"]
