"""Subscriptions: which user wants which location's report.

A subscription is a distinct (user_id, location_id) with at least one
`user_location` row flagged active, whose user exists in `user_detail` and
whose location exists in `locations`. Names and countries compare exactly:
'Viet Nam' and 'Vietnam' are different countries here, as they are in the
stored dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_pairs(user_location: DataFrame) -> DataFrame:
    """Distinct (user_id, location_id) having an active row; null flags are not active."""
    return (user_location.where(F.col("is_activated") == 1)
            .select("user_id", "location_id").distinct())


def active_subscriptions(user_detail: DataFrame, user_location: DataFrame,
                         locations: DataFrame, user_name: str | None = None,
                         country: str | None = None) -> DataFrame:
    """Active subscriptions with the user's name and the location's country.

    `None` for `user_name` or `country` means every value. Columns: user_id,
    user_name, location_id, country.
    """
    users = user_detail.select("user_id", "user_name")
    if user_name is not None:
        users = users.where(F.col("user_name") == F.lit(user_name))
    locs = locations.select("location_id", "country")
    if country is not None:
        locs = locs.where(F.col("country") == F.lit(country))
    subs = active_pairs(user_location).join(users, "user_id").join(locs, "location_id")
    return subs.select("user_id", "user_name", "location_id", "country")


def subscriptions(user_detail: DataFrame, user_location: DataFrame, locations: DataFrame,
                  user_name: str | None = None, country: str | None = None) -> DataFrame:
    """(user_id, location_id) of the active subscriptions."""
    return active_subscriptions(user_detail, user_location, locations,
                                user_name, country).select("user_id", "location_id")


def dangling_subscriptions(user_location: DataFrame, user_detail: DataFrame,
                           locations: DataFrame) -> DataFrame:
    """Subscription pairs, whatever their flag, whose user or location is unknown."""
    pairs = user_location.select("user_id", "location_id").distinct()
    users = user_detail.select("user_id").distinct().withColumn("_u", F.lit(True))
    locs = locations.select("location_id").distinct().withColumn("_l", F.lit(True))
    out = pairs.join(users, "user_id", "left").join(locs, "location_id", "left")
    out = out.select(
        "user_id", "location_id",
        F.col("_u").isNull().alias("missing_user"),
        F.col("_l").isNull().alias("missing_location"),
    )
    return out.where(F.col("missing_user") | F.col("missing_location"))


def subscriber_counts(user_location: DataFrame) -> DataFrame:
    """Subscribed and actively subscribed users per location, rows taken as they are."""
    return user_location.groupBy("location_id").agg(
        F.countDistinct("user_id").alias("subscribers"),
        F.countDistinct(F.when(F.col("is_activated") == 1, F.col("user_id"))).alias(
            "active_subscribers"),
    )
