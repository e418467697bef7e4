"""Scalar column expressions: time conversion, display units, text and JSON helpers.

Every function here takes and returns `Column`s built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from slotcast.functions.json import decode, first_condition, rain_or_zero, text_value, unwrap
from slotcast.functions.time import (
    as_day,
    as_second,
    epoch_to_local,
    horizon,
    local_wall_time,
    outlook_slots,
    parse_wall_time,
    today_slots,
    utc_date,
    utc_wall_time,
)

__all__ = [
    "as_day", "as_second", "parse_wall_time",
    "decode", "epoch_to_local", "first_condition", "horizon",
    "local_wall_time", "outlook_slots",
    "rain_or_zero", "text_value", "today_slots", "unwrap", "utc_date", "utc_wall_time",
]
