"""Jobs that look into responses whatever their shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.profile import field_profile
from slotcast.sources.tables import Tables


def payload_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of both feeds' responses with its JSON types and when each was seen.

    Shows changes in the service's format on the day they start: new fields, and
    known ones that change their type or stay away.
    """
    t = Tables(spark, base_dir)
    feeds = [field_profile(pulls).select(F.lit(feed).alias("feed"), "*")
             for feed, pulls in (("3h", t.pulls), ("daily", t.daily_pulls))]
    return feeds[0].union(feeds[1])
