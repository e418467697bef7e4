"""Analytics jobs over the newest vintages and the revision history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators import analytics as A
from slotcast.operators import areas
from slotcast.operators.subscriptions import active_subscriptions, subscriber_counts
from slotcast.operators.vintages import latest_vintage
from slotcast.plans.session import AS_OF, run_dir, stored
from slotcast.sources.tables import Tables


def forecast_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """First against newest temperature of every slot forecast at least twice."""
    return A.forecast_revisions(Tables(spark, base_dir).history)


def lead_time_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute error and bias of earlier vintages per lead day."""
    return A.lead_time_error(Tables(spark, base_dir).history)


def daily_location_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily weather summary per location from the newest vintages."""
    return A.daily_location_summary(latest_vintage(Tables(spark, base_dir).history))


def daily_low_high(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily low and high per location from the newest vintages."""
    return A.daily_low_high(latest_vintage(Tables(spark, base_dir).history))


def condition_mix_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of slots per condition group for each country and day."""
    t = Tables(spark, base_dir)
    return A.condition_mix(latest_vintage(t.history), t.locations)


def hottest_locations_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten hottest locations of each day by daily high."""
    return A.hottest_locations(latest_vintage(Tables(spark, base_dir).history), 10)


def pop_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often forecast rain chances come true, per probability decile."""
    return A.pop_calibration(Tables(spark, base_dir).history)


def temperature_bias_by_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-location linear correction of day-ahead temperature forecasts."""
    return A.temperature_bias(Tables(spark, base_dir).history)


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate temperature percentiles per country and day."""
    t = Tables(spark, base_dir)
    return A.temperature_quantiles(latest_vintage(t.history), t.locations)


def condition_display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct condition text with its display form and frequency."""
    return A.condition_catalogue(Tables(spark, base_dir).history)


def subscriber_counts_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribed and actively subscribed users per location."""
    return subscriber_counts(Tables(spark, base_dir).user_locations)


def approx_subscribers_per_country(spark: SparkSession, base_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscribed users per country."""
    t = Tables(spark, base_dir)
    subs = active_subscriptions(t.users, t.user_locations, t.locations)
    return subs.groupBy("country").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))


def forecast_skill_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute error and bias of earlier vintages per location and lead day."""
    return A.forecast_skill_by_location(Tables(spark, base_dir).history)


def rain_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when until when it rains at each location, and how much."""
    return A.rain_periods(Tables(spark, base_dir).history)


def hourly_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """An hourly series per location, to join with other hourly data."""
    return A.hourly_forecast(Tables(spark, base_dir).history)


def forecast_ranges(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Coming slots with a likely temperature range, so that reports can show how sure a forecast is."""
    return A.forecast_ranges(Tables(spark, base_dir).history, as_of)


def rain_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which locations have rain at the same time and lie close together, so that one warning serves them all."""
    t = Tables(spark, base_dir)
    wet = stored(areas.wet_locations(t.history, t.locations, t.location_offsets), run_dir(spark, "rain_areas"))
    return areas.rain_areas(wet, t.locations)
