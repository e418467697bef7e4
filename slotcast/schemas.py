"""Declared schemas for every table and payload the library reads or writes.

Nothing is inferred: JSON bodies, CSV files and Parquet tables are all read
under these types, so a changed upstream field surfaces as a rejected pull or
a failed load instead of a silently different column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the flattened 3-hourly forecast history, in table order.
HISTORY_COLUMNS = [
    "location_id", "dates", "temperature", "feels_like", "temp_min", "temp_max",
    "pressure", "sea_level", "grnd_level", "humidity", "weather_main",
    "weather_description", "cloudiness", "wind_speed", "wind_direction",
    "gust_speed", "visibility", "pop", "rain_3h", "retrieval_time", "pull_id",
]

HISTORY = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("dates", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("sea_level", T.IntegerType()),
    T.StructField("grnd_level", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("cloudiness", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_direction", T.IntegerType()),
    T.StructField("gust_speed", T.DoubleType()),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("pop", T.DoubleType()),
    T.StructField("rain_3h", T.DoubleType()),
    T.StructField("retrieval_time", T.TimestampNTZType()),
    T.StructField("pull_id", T.LongType()),
])

# Landed API responses; the 3-hourly and the daily feed share this layout.
PULLS = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

LOCATION_OFFSETS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("utc_offset", T.IntegerType()),
])

USER_DETAIL = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
])

USER_LOCATION = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("is_activated", T.IntegerType()),
])

RECIPIENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()),
])

TABLE_SCHEMAS = {
    "forecast_history": HISTORY,
    "forecast_pulls": PULLS,
    "daily_pulls": PULLS,
    "locations": LOCATIONS,
    "location_offsets": LOCATION_OFFSETS,
    "user_detail": USER_DETAIL,
    "user_location": USER_LOCATION,
    "recipients": RECIPIENTS,
}

# The texts are kept as VARIANT: declared as strings, they would also take numbers and objects.
_CONDITION = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("main", T.VariantType()),
    T.StructField("description", T.VariantType()),
    T.StructField("icon", T.StringType()),
])

# One 3-hourly API response. Integer fields are declared as integers, so a
# fraction or a quoted number in them decodes to null and the pull is rejected.
PAYLOAD_3H = T.StructType([
    T.StructField("cod", T.StringType()),
    T.StructField("message", T.DoubleType()),
    T.StructField("cnt", T.IntegerType()),
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("dt", T.LongType()),
        T.StructField("main", T.StructType([
            T.StructField("temp", T.DoubleType()),
            T.StructField("feels_like", T.DoubleType()),
            T.StructField("temp_min", T.DoubleType()),
            T.StructField("temp_max", T.DoubleType()),
            T.StructField("pressure", T.IntegerType()),
            T.StructField("sea_level", T.IntegerType()),
            T.StructField("grnd_level", T.IntegerType()),
            T.StructField("humidity", T.IntegerType()),
            T.StructField("temp_kf", T.DoubleType()),
        ])),
        T.StructField("weather", T.ArrayType(_CONDITION)),
        T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
        T.StructField("wind", T.StructType([
            T.StructField("speed", T.DoubleType()),
            T.StructField("deg", T.IntegerType()),
            T.StructField("gust", T.DoubleType()),
        ])),
        T.StructField("visibility", T.IntegerType()),
        T.StructField("pop", T.DoubleType()),
        T.StructField("rain", T.StructType([T.StructField("3h", T.DoubleType())])),
        T.StructField("sys", T.StructType([T.StructField("pod", T.StringType())])),
        T.StructField("dt_txt", T.StringType()),
    ]))),
    T.StructField("city", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("coord", T.StructType([
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
        ])),
        T.StructField("country", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("timezone", T.IntegerType()),
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
    ])),
])

# One daily API response, after unwrapping a twice-encoded body.
PAYLOAD_DAILY = T.StructType([
    T.StructField("city", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("coord", T.StructType([
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
        ])),
        T.StructField("country", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("timezone", T.IntegerType()),
    ])),
    T.StructField("cod", T.StringType()),
    T.StructField("message", T.DoubleType()),
    T.StructField("cnt", T.IntegerType()),
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("dt", T.LongType()),
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
        T.StructField("temp", T.StructType([
            T.StructField("day", T.DoubleType()),
            T.StructField("min", T.DoubleType()),
            T.StructField("max", T.DoubleType()),
            T.StructField("night", T.DoubleType()),
            T.StructField("eve", T.DoubleType()),
            T.StructField("morn", T.DoubleType()),
        ])),
        T.StructField("feels_like", T.StructType([
            T.StructField("day", T.DoubleType()),
            T.StructField("night", T.DoubleType()),
            T.StructField("eve", T.DoubleType()),
            T.StructField("morn", T.DoubleType()),
        ])),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("weather", T.ArrayType(_CONDITION)),
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.IntegerType()),
        T.StructField("gust", T.DoubleType()),
        T.StructField("clouds", T.IntegerType()),
        T.StructField("pop", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
    ]))),
])

DAILY_COLUMNS = [
    "location_id", "dates", "temperature_day", "temperature_night", "humidity",
    "wind", "weather_description", "pop", "retrieval_time", "pull_id",
]

DAILY = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("dates", T.TimestampNTZType()),
    T.StructField("temperature_day", T.DoubleType()),
    T.StructField("temperature_night", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind", T.DoubleType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("pop", T.DoubleType()),
    T.StructField("retrieval_time", T.TimestampNTZType()),
    T.StructField("pull_id", T.LongType()),
])

REJECTED = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

TODAY_COLUMNS = ["temperature", "weather_description", "humidity", "dates", "retrieval_time"]

OUTLOOK_COLUMNS = [
    "temperature", "feels_like", "pop", "humidity", "wind_speed",
    "weather_description", "cloudiness", "visibility", "dates", "retrieval_time",
]
