"""slotcast: forecast-feed analytics on Spark.

Flattens landed weather-forecast API responses into an append-only history,
resolves the newest forecast vintage of every location and slot, joins it to
user subscriptions and renders same-day and multi-day reports for every
subscriber in one job. Everything is a DataFrame transformation; see the
README for the module map.
"""

__version__ = "0.1.0"
