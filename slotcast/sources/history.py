"""The forecast history and clean daily tables, and versioned rewrites.

History is append-only Parquet partitioned by `slot_date`, the local date of
the slot, so report queries read only the days they need. Tables that are
rewritten as a whole (a compacted history, the current-forecast table) are
written as numbered versions beside each other; a version becomes current
only once its write job has committed, so readers never see a partial table
and nothing earlier is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotcast.schemas import DAILY, HISTORY, HISTORY_COLUMNS

PARTITION = "slot_date"
HISTORY_TABLE = T.StructType([*HISTORY.fields, T.StructField(PARTITION, T.DateType())])
DAILY_TABLE = T.StructType([*DAILY.fields, T.StructField(PARTITION, T.DateType())])


def with_slot_date(rows: DataFrame) -> DataFrame:
    return rows.select(*HISTORY_COLUMNS).withColumn(PARTITION, F.to_date("dates"))


def append_history(rows: DataFrame, table_path: str) -> None:
    """Append flat history rows, partitioned by slot date.

    The rebalance hint lets adaptive execution split a heavy day over several
    writers and merge light ones, instead of one task (and one file) per day.
    """
    (with_slot_date(rows).hint("rebalance", PARTITION)
     .write.mode("append").partitionBy(PARTITION).parquet(table_path))


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The history table with its `slot_date` partition column."""
    return spark.read.schema(HISTORY_TABLE).parquet(table_path)


def append_daily(rows: DataFrame, path: str) -> None:
    """Append clean daily rows, partitioned by slot date."""
    (rows.select(*DAILY.fieldNames()).withColumn(PARTITION, F.to_date("dates"))
     .hint("rebalance", PARTITION).write.mode("append").partitionBy(PARTITION).parquet(path))


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """The clean daily table with its `slot_date` partition column."""
    return spark.read.schema(DAILY_TABLE).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's own file system."""
    _, p, fs = _fs(spark, path)
    return fs.exists(p)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has made itself."""
    _, p, fs = _fs(spark, path)
    fs.delete(p, True)


def write_version(df: DataFrame, table_dir: str, partition_by: str | None = PARTITION) -> str:
    """Write `df` as a new version folder of `table_dir` and return its path.

    Rows are rebalanced by partition first, so a date gets few files, not one
    from every task.
    """
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir.rstrip('/')}/{version}"
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    writer.parquet(path)
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of `table_dir`, or None."""
    jvm, root, fs = _fs(spark, table_dir)
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            name = status.getPath().getName()
            if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                done.append(name)
    return f"{table_dir.rstrip('/')}/{max(done)}" if done else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current version of a versioned history-shaped table."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return read_history(spark, path)
