"""Exactly-once output of micro-batches to append-only logs.

Each micro-batch writes one folder named after its batch id. A batch that is
replayed after a restart finds its committed folder and writes nothing; a
folder left half-written by a crash has no `_SUCCESS` marker and is ignored
by readers, so every batch counts exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, log_dir: str, batch_id: int | None = None) -> dict[int, str]:
    """Batch id to committed folder path: of one batch, or of all batches of a log."""
    name = "b*" if batch_id is None else f"b{batch_id:012d}-*"
    _, pattern, fs = _fs(spark, f"{log_dir.rstrip('/')}/{name}/_SUCCESS")
    out: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().getParent().getName()
        out.setdefault(int(folder[1:13]), f"{log_dir.rstrip('/')}/{folder}")
    return out


def write_batch_once(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder unless already committed."""
    spark = df.sparkSession
    if committed_batches(spark, log_dir, batch_id):
        return
    df.write.mode("errorifexists").parquet(
        f"{log_dir.rstrip('/')}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """All committed micro-batch rows of a log (empty when none)."""
    paths = sorted(committed_batches(spark, log_dir).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
