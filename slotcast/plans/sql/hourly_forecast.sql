WITH slots AS (
  SELECT location_id, dates, temperature, humidity, wind_speed
  FROM forecast_history
  QUALIFY row_number() OVER (PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) = 1
),
hours AS (
  SELECT location_id, unnest(generate_series(date_trunc('hour', min(dates)), max(dates), INTERVAL 1 HOUR)) AS hour
  FROM slots GROUP BY location_id
),
around AS (
  SELECT h.location_id, h.hour, a.dates AS a_at, a.temperature AS a_t, a.humidity AS a_h, a.wind_speed AS a_w,
         b.dates AS b_at, b.temperature AS b_t, b.humidity AS b_h, b.wind_speed AS b_w,
         (epoch(h.hour) - epoch(a.dates)) / nullif(epoch(b.dates) - epoch(a.dates), 0) AS way
  FROM hours h
  ASOF JOIN slots a ON h.location_id = a.location_id AND h.hour >= a.dates
  ASOF JOIN slots b ON h.location_id = b.location_id AND h.hour <= b.dates
)
SELECT location_id, hour,
       CASE WHEN a_at = hour THEN a_t ELSE a_t + (b_t - a_t) * way END AS temperature,
       CASE WHEN a_at = hour THEN a_h ELSE a_h + (b_h - a_h) * way END AS humidity,
       CASE WHEN a_at = hour THEN a_w ELSE a_w + (b_w - a_w) * way END AS wind_speed,
       a_at <> hour AS interpolated
FROM around
WHERE epoch(b_at) - epoch(a_at) <= 12 * 3600
