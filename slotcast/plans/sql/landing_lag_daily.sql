-- Landings, late landings and the longest delay per UTC landing day.
WITH d AS (SELECT DISTINCT pull_id, location_id, fetched_at, landed_at, status FROM forecast_pulls)
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, count(*) AS landings,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 > 3600) AS late_landings,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6) AS max_lag_seconds
FROM d GROUP BY 1
