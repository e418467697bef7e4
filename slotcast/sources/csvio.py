"""CSV boundaries: the clean history file with its positional bulk load, and
the report exports.

Strings keep leading and trailing spaces, commas, quotes and line breaks:
whitespace trimming is off and quotes are escaped by doubling. An empty string
is written in quotes and null without, and the reader keeps them apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotcast.schemas import DAILY, HISTORY, HISTORY_COLUMNS
from slotcast.sources.history import append_history

WALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TEXT = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": WALL_TIME_FORMAT,
}


def _options(obj, extra: dict | None = None):
    for k, v in {**_TEXT, **(extra or {})}.items():
        obj = obj.option(k, v)
    return obj


# The reader takes a cell for null if it equals this text, which no file holds; left at its
# default, empty text would be null as well.
_NULLS = {"nullValue": "\u0000"}

# A file whose text may hold line breaks is read by one task, so files are kept to about 40 MB.
ROWS_PER_FILE = 250_000

# Clean files for exchange carry no pull id.
HISTORY_FILE = T.StructType([f for f in HISTORY.fields if f.name != "pull_id"])
DAILY_FILE = T.StructType([f for f in DAILY.fields if f.name != "pull_id"])


def write_clean(rows: DataFrame, path: str, columns: Sequence[str] = HISTORY_COLUMNS) -> None:
    """Write flat rows as CSV files: a header of the column names, no index, overwriting."""
    _options(rows.select(*columns).write.mode("overwrite"), {"maxRecordsPerFile": ROWS_PER_FILE}).csv(path)


def read_clean(spark: SparkSession, path: str, schema: T.StructType = HISTORY) -> DataFrame:
    """Read a clean CSV by column position under `schema`; a malformed row raises."""
    reader = _options(spark.read.schema(schema),
                      {"mode": "FAILFAST", "enforceSchema": True, "multiLine": True, **_NULLS})
    return reader.csv(path)


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a `pull_id` that depends on the whole row alone.

    Rows loaded again get the same ids, so they count as copies, not as new
    vintages. Each row is a pull of its own, so counts of pulls count rows.
    """
    whole = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return rows.withColumn("pull_id", F.xxhash64(whole))


def load_history(spark: SparkSession, csv_path: str, table_path: str, pull_ids: bool = True) -> None:
    """Bulk-append a clean CSV into the history table, partitioned by slot date.

    Without `pull_ids` the file has 20 columns.

    The read fails fast on a malformed row, and the append is one write job,
    so a bad file fails the whole load and commits nothing.
    """
    rows = read_clean(spark, csv_path) if pull_ids else with_row_id(read_clean(spark, csv_path, HISTORY_FILE))
    append_history(rows, table_path)


# Report columns printed with two decimals.
DECIMAL_COLUMNS = ("temperature", "feels_like", "pop", "wind_speed")


def to_report_decimals(report: DataFrame, columns: Sequence[str] = DECIMAL_COLUMNS) -> DataFrame:
    """Doubles as DECIMAL(8,2), rounded half up."""
    return report.withColumns({c: F.col(c).cast("decimal(8,2)")
                               for c in columns if c in report.columns})


def export_report(report: DataFrame, path: str,
                  order: Sequence[str] = ("user_id", "location_id", "dates")) -> None:
    """Write a report as CSV: header of column names, two-decimal numbers, CRLF
    line ends, rows ordered by user, location and slot across the part files."""
    rows = to_report_decimals(report).orderBy(*order)
    _options(rows.write.mode("overwrite"), {"lineSep": "\r\n"}).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported report back under its declared schema.

    The writer ends lines inside quoted text like all others; that is undone.
    """
    reader = _options(spark.read.schema(schema),
                      {"mode": "FAILFAST", "lineSep": "\r\n", "multiLine": True, **_NULLS})
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return reader.csv(path).withColumns({c: F.replace(c, F.lit("\r\n"), F.lit("\n")) for c in texts})
