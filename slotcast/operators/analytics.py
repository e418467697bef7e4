"""Forecast analytics over the newest vintages: daily summaries, rankings,
condition mixes, revision and skill statistics, and quantile estimates.

Every statistic here is a grouped aggregation with map-side partial
aggregation; no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.text import title_case
from slotcast.functions.time import epoch_to_local, ntz, seconds_between
from slotcast.operators.vintages import (SLOT_KEY, by_slot, distinct_vintages, latest_vintage, retrieved_by,
                                         with_newest)

SLOT_SECONDS = 3 * 3600


def lead_hours(slot: str = "dates", retrieved: str = "retrieval_time"):
    """Hours from retrieval to the slot, with fractions."""
    return seconds_between(retrieved, slot) / F.lit(3600.0)


def forecast_revisions(history: DataFrame) -> DataFrame:
    """First and newest temperature of every slot forecast by at least two pulls."""
    order = F.struct("retrieval_time", "pull_id")
    agg = distinct_vintages(by_slot(history)).groupBy(*SLOT_KEY).agg(
        F.count(F.lit(1)).alias("vintages"),
        F.min("retrieval_time").alias("first_retrieval"),
        F.max("retrieval_time").alias("last_retrieval"),
        F.min_by("temperature", order).alias("first_temperature"),
        F.max_by("temperature", order).alias("last_temperature"),
    )
    return agg.where(F.col("vintages") >= 2).withColumn(
        "temperature_change", F.col("last_temperature") - F.col("first_temperature"))


def lead_time_error(history: DataFrame) -> DataFrame:
    """Error of earlier vintages against the newest of the same slot, per lead day."""
    rows = with_newest(history, ["temperature"])
    lead = lead_hours()
    pairs = rows.where(~F.col("is_newest") & (lead >= 0)
                       & F.col("temperature").isNotNull()
                       & F.col("newest_temperature").isNotNull())
    err = F.col("temperature") - F.col("newest_temperature")
    return pairs.groupBy(
        F.floor(lead / F.lit(24.0)).cast("int").alias("lead_day")
    ).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.avg(err).alias("bias"),
    )


def daily_low_high(latest: DataFrame) -> DataFrame:
    """Least temp_min and greatest temp_max per location and local day."""
    return latest.groupBy("location_id", F.to_date("dates").alias("day")).agg(
        F.min("temp_min").alias("low"),
        F.max("temp_max").alias("high"),
        F.count(F.lit(1)).alias("slots"),
    )


def daily_location_summary(latest: DataFrame) -> DataFrame:
    """Per location and day: slots, temperature range and mean, rain, wind, humidity."""
    return latest.groupBy("location_id", F.to_date("dates").alias("day")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.min("temp_min").alias("min_temp"),
        F.max("temp_max").alias("max_temp"),
        F.avg("temperature").alias("mean_temperature"),
        F.sum("rain_3h").alias("rain_total"),
        F.max("wind_speed").alias("max_wind"),
        F.avg("humidity").alias("mean_humidity"),
    )


def condition_mix(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """Share of slots per condition group, for each country and day."""
    rows = latest.join(locations.select("location_id", "country"), "location_id")
    counts = rows.groupBy("country", F.to_date("dates").alias("day"), "weather_main").agg(
        F.count(F.lit(1)).alias("slots"))
    total = F.sum("slots").over(Window.partitionBy("country", "day"))
    return counts.withColumn("share", F.col("slots") / total)


def hottest_locations(latest: DataFrame, k: int = 10) -> DataFrame:
    """The `k` locations with the greatest daily high of each day."""
    highs = (latest.groupBy("location_id", F.to_date("dates").alias("day"))
             .agg(F.max("temp_max").alias("high")).where(F.col("high").isNotNull()))
    w = Window.partitionBy("day").orderBy(F.col("high").desc(), F.col("location_id").asc())
    ranked = highs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "location_id", "high")


def pop_calibration(history: DataFrame) -> DataFrame:
    """Share of slots whose newest vintage shows rain, by earlier rain-chance decile."""
    rows = with_newest(history, ["rain_3h"])
    pairs = rows.where(~F.col("is_newest") & F.col("pop").isNotNull()
                       & F.col("newest_rain_3h").isNotNull())
    bucket = F.least(F.floor(F.col("pop") * F.lit(10.0)), F.lit(9)).cast("int")
    return pairs.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("pop").alias("mean_pop"),
        F.avg((F.col("newest_rain_3h") > 0).cast("double")).alias("rain_rate"),
    )


def temperature_bias(history: DataFrame, min_lead: float = 24.0, max_lead: float = 48.0) -> DataFrame:
    """Per-location least-squares line from day-ahead forecasts to the newest vintage.

    Uses Spark's single-pass regression aggregates, which merge partial
    moments stably, so a location with many pairs never sits in one task
    as a list.
    """
    rows = with_newest(history, ["temperature"])
    lead = lead_hours()
    pairs = rows.where(~F.col("is_newest") & (lead >= min_lead) & (lead < max_lead)
                       & F.col("temperature").isNotNull()
                       & F.col("newest_temperature").isNotNull())
    y, x = F.col("newest_temperature"), F.col("temperature")
    fit = pairs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
    )
    fit = fit.where((F.col("n") >= 2) & (F.col("_sxx") > 0))
    sse = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    return fit.select("location_id", "n", "intercept", "slope",
                      F.sqrt(sse / F.col("n")).alias("rmse"))


def temperature_quantiles(latest: DataFrame, locations: DataFrame,
                          accuracy: int = 100_000) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per country and day."""
    rows = latest.where(F.col("temperature").isNotNull()).join(
        locations.select("location_id", "country"), "location_id")
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("country", F.to_date("dates").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("country", "day", "n", F.col("_q")[0].alias("p10"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def condition_catalogue(history: DataFrame) -> DataFrame:
    """Every distinct condition text with its display form and number of rows."""
    counts = (history.where(F.col("weather_description").isNotNull())
              .groupBy("weather_description").agg(F.count(F.lit(1)).alias("occurrences")))
    return counts.select("weather_description",
                         title_case("weather_description").alias("display"), "occurrences")



def forecast_skill_by_location(history: DataFrame) -> DataFrame:
    """lead_time_error per location: earlier vintages against the newest of the
    same slot, per location and lead day, to find where forecasts drift most."""
    rows = with_newest(history, ["temperature"])
    lead = lead_hours()
    pairs = rows.where(~F.col("is_newest") & (lead >= 0)
                       & F.col("temperature").isNotNull()
                       & F.col("newest_temperature").isNotNull())
    err = F.col("temperature") - F.col("newest_temperature")
    return pairs.groupBy(
        "location_id", F.floor(lead / F.lit(24.0)).cast("int").alias("lead_day")
    ).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.avg(err).alias("bias"),
    )


def rain_periods(history: DataFrame) -> DataFrame:
    """Unbroken runs of rainy slots per location, by newest vintages.

    Slots three hours apart belong together. Counting a location's rainy slots
    in order and going back three hours for each leads all slots of one run to
    the same moment.
    """
    wet = latest_vintage(history).where("rain_3h > 0").withColumn(
        "_seconds", seconds_between(ntz("1970-01-01 00:00:00"), "dates").cast("long"))
    in_order = Window.partitionBy("location_id", F.pmod("_seconds", F.lit(SLOT_SECONDS))).orderBy("dates")
    run = F.col("_seconds") - SLOT_SECONDS * F.row_number().over(in_order)
    return wet.withColumn("_run", run).groupBy("location_id", "_run").agg(
        F.min("dates").alias("period_start"),
        F.timestamp_add("SECOND", F.lit(SLOT_SECONDS), F.max("dates")).alias("period_end"),
        F.count(F.lit(1)).alias("slots"), F.sum("rain_3h").alias("rain_total"),
        F.max("rain_3h").alias("peak_rain"), F.max("pop").alias("max_pop")).drop("_run")


def hourly_forecast(history: DataFrame, longest_gap_hours: int = 12) -> DataFrame:
    """Temperature, humidity and wind of every full hour, by newest vintages.

    A slot on a full hour gives its own values. Hours between two slots lie on the
    straight line between them, unless these are further apart than
    `longest_gap_hours`. Nothing is added before a location's first slot or after
    its last.
    """
    values = ["temperature", "humidity", "wind_speed"]
    following = Window.partitionBy("location_id").orderBy("dates")
    slots = (latest_vintage(history).select("location_id", "dates", *(F.col(v).cast("double").alias(v) for v in values))
             .withColumn("at", seconds_between(ntz("1970-01-01 00:00:00"), "dates"))
             .withColumn("next", F.lead(F.struct("at", *values)).over(following)))
    near = F.col("next.at") - F.col("at") <= longest_gap_hours * 3600
    first = F.ceil(F.col("at") / 3600)
    last = F.when(near, F.ceil(F.col("next.at") / 3600) - 1).otherwise(F.floor(F.col("at") / 3600))
    hours = (slots.withColumns({"first": first, "last": last}).where("first <= last")
             .withColumn("n", F.explode(F.sequence("first", "last"))))
    on_slot, way = F.col("n") * 3600 == F.col("at"), (F.col("n") * 3600 - F.col("at")) / (F.col("next.at") - F.col("at"))
    return hours.select(
        "location_id", epoch_to_local(F.col("n") * 3600, 0).alias("hour"),
        *(F.when(on_slot, F.col(v)).otherwise(F.col(v) + (F.col(f"next.{v}") - F.col(v)) * way).alias(v) for v in values),
        (~on_slot).alias("interpolated"))


def forecast_ranges(history: DataFrame, as_of, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """The newest forecast of every slot after `as_of`, with the range its temperature will likely lie in.

    The range comes from past slots, whose newest forecast was made on the day
    itself: how far their earlier forecasts of the same lead time were off, from
    percentile `low` to percentile `high`. Only rows retrieved by `as_of` count.
    """
    lead_day = F.floor(lead_hours() / 24).cast("int")
    past = with_newest(retrieved_by(history, as_of).where(F.col("dates") <= ntz(as_of)), ["temperature", "retrieval_time"])
    errors = (past.where(~F.col("is_newest") & (F.floor(lead_hours(retrieved="newest_retrieval_time") / 24) == 0))
              .select(lead_day.alias("lead_day"), (F.col("newest_temperature") - F.col("temperature")).alias("error"))
              .where("error is not null").groupBy("lead_day", "error").agg(F.count(F.lit(1)).alias("times")))
    ranges = errors.groupBy("lead_day").agg(
        F.percentile("error", F.array(F.lit(low), F.lit(high)), F.col("times")).alias("_off"),
        F.sum("times").alias("past_errors"))
    coming = latest_vintage(history.where(F.col("dates") > ntz(as_of)), as_of).withColumn("lead_day", lead_day)
    # One row per lead day, and forecasts reach days ahead, not years.
    return coming.join(F.broadcast(ranges), "lead_day", "left").select(
        *SLOT_KEY, "temperature", "lead_day", (F.col("temperature") + F.col("_off")[0]).alias("range_low"),
        (F.col("temperature") + F.col("_off")[1]).alias("range_high"),
        F.coalesce("past_errors", F.lit(0)).alias("past_errors"))
