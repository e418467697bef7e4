"""Intermediate results kept as tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slotcast.plans.session import run_dir


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` once to a new folder of the shared storage and read them back.

    Later steps read the table instead of repeating its work, and a lost
    executor costs only the tasks it was running.
    """
    spark = rows.sparkSession
    path = f"{run_dir(spark, 'llm')}/{name}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
