"""Session-level helpers: where a job may write, and the defaults of the reports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Default parameters of the report jobs: the report day and the moment
# at which it is built (inclusive cut-off on retrieval_time).
REPORT_DATE = dt.date(2024, 3, 10)
AS_OF = dt.datetime(2024, 3, 10, 12, 0, 0)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from `spark.checkpoint.dir`.

    Jobs write intermediate tables, landings and checkpoints only there, never
    to a machine-local temporary folder, so a lost executor cannot lose them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` inside the shared folder."""
    return f"{shared_dir(spark)}/slotcast/{job}/{uuid.uuid4().hex}"


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a table and read it back, for steps that read them several times."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
