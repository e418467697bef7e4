"""Hand-built history rows for the rule tests. All values are made up."""

from __future__ import annotations

import datetime as dt

from slotcast.schemas import HISTORY


def history_row(location_id, dates, retrieval_time, pull_id, temperature=290.0, **kw):
    base = dict(location_id=location_id, dates=dates, temperature=temperature,
                feels_like=temperature, temp_min=temperature - 1, temp_max=temperature + 1,
                pressure=1010, sea_level=1010, grnd_level=990, humidity=60,
                weather_main="Clouds", weather_description="few clouds", cloudiness=20,
                wind_speed=2.0, wind_direction=90, gust_speed=3.0, visibility=10000, pop=0.1,
                rain_3h=0.0, retrieval_time=retrieval_time, pull_id=pull_id)
    base.update(kw)
    return tuple(base[f.name] for f in HISTORY.fields)


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY)


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
