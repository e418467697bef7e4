"""Audit jobs: repeated loads, ties, collisions, dangling and stale data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import audits as Q
from slotcast.operators.subscriptions import dangling_subscriptions as _dangling, subscriptions
from slotcast.plans.session import AS_OF
from slotcast.operators.ingest import ingest_3h
from slotcast.sources.tables import Tables


def duplicate_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pulls loaded into the history more than once."""
    return Q.duplicate_loads(Tables(spark, base_dir).history)


def tie_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slots whose newest retrieval time is shared by several pulls."""
    return Q.tied_slots(Tables(spark, base_dir).history)


def slot_collision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot and retrieval-time pairs shared by several locations."""
    return Q.slot_collisions(Tables(spark, base_dir).history)


def pulls_per_location_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded pulls and rows per location and retrieval day."""
    return Q.pulls_per_location_day(Tables(spark, base_dir).history)


def dangling_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscription rows pointing to unknown users or locations."""
    t = Tables(spark, base_dir)
    return _dangling(t.user_locations, t.users, t.locations)


def stale_locations(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Subscribed locations without a load in the day before `as_of`."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    return Q.stale_locations(t.history, subs, as_of)


def reconcile_history_with_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed 3-hourly pulls whose slots history lacks or holds with other values."""
    t = Tables(spark, base_dir)
    return Q.reconciled(ingest_3h(t.pulls)[0], t.history)
