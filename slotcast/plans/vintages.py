"""Vintage jobs over the whole forecast history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import vintages as V
from slotcast.plans.session import AS_OF
from slotcast.sources.tables import Tables


def latest_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest vintage of every location and slot, ties to the greatest pull_id."""
    return V.latest_vintage(V.by_slot(Tables(spark, base_dir).history))


def latest_vintage_all_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct pull tied at the newest retrieval time of its slot."""
    return V.latest_vintage(V.by_slot(Tables(spark, base_dir).history), ties="all")


def latest_vintage_as_of(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Newest vintage per slot among rows retrieved by `as_of`."""
    return V.latest_vintage(V.by_slot(Tables(spark, base_dir).history), as_of=as_of)


def max_retrieval_per_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest retrieval time and distinct pulls per location and slot."""
    return V.max_retrieval(Tables(spark, base_dir).history)


def join_back_latest_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest retrieval per slot time alone, joined back on (dates, retrieval_time)."""
    return V.join_back_latest(Tables(spark, base_dir).history)


def vintage_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct vintage of a slot numbered in retrieval order."""
    return V.vintage_sequence(Tables(spark, base_dir).history)


def vintage_changes(spark: SparkSession, base_dir: str,
                    since=dt.datetime(2024, 3, 10, 6, 0, 0), until=AS_OF) -> DataFrame:
    """Slots whose newest vintage changed between two moments, to resend only those."""
    return V.vintage_changes(Tables(spark, base_dir).history, since, until)
