"""Raw landing of fetched responses: append-only JSON lines, partitioned by
feed and UTC fetch date, bodies kept character for character.

Landing before parsing means history can always be rebuilt from the raw
files, and a retried task never has to call the forecast service again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotcast.functions.time import utc_date
from slotcast.schemas import PULLS

# Microseconds and an explicit offset, so landed instants read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Partition columns come last, where file sources put them.
LANDED = T.StructType([*PULLS.fields, T.StructField("feed", T.StringType()),
                       T.StructField("fetch_date", T.DateType())])
LANDED_COLUMNS = ["feed", "fetch_date", *PULLS.fieldNames()]


def landing_rows(pulls: DataFrame, feed: str) -> DataFrame:
    """Fetch results with their feed and UTC fetch date; nothing filtered or repaired."""
    return pulls.select(F.lit(feed).alias("feed"), utc_date("fetched_at").alias("fetch_date"),
                        *PULLS.fieldNames())


def land_raw(pulls: DataFrame, path: str, feed: str) -> None:
    """Append fetch results under `path/feed=<feed>/fetch_date=<date>/`.

    Appending never touches an earlier landing. Each task writes what it
    has fetched or read; bodies don't cross the network, and a lost executor
    repeats only its own fetches.
    """
    rows = landing_rows(pulls, feed)
    (rows.write.mode("append").partitionBy("feed", "fetch_date")
     .option("timestampFormat", TIMESTAMP_FORMAT).option("ignoreNullFields", "false")
     .option("compression", "gzip").json(path))


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Response files that each hold one whole payload, as (path, body) rows.

    Each file is read whole, so a payload spread over several lines stays one
    body; decode it with the ingest operators like any landed body.
    """
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("path"), F.col("value").alias("body")))


def read_landed(spark: SparkSession, path: str, feed: str | None = None) -> DataFrame:
    """Landed rows under `path`, with `feed` and `fetch_date` from the folder names."""
    df = (spark.read.schema(LANDED).option("timestampFormat", TIMESTAMP_FORMAT)
          .option("basePath", path).json(path)).select(*LANDED_COLUMNS)
    return df if feed is None else df.where(F.col("feed") == feed)
