WITH known AS (
  SELECT *, CAST(floor((epoch(dates) - epoch(retrieval_time)) / 86400) AS INTEGER) AS lead_day,
         row_number() OVER (PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) AS age
  FROM (SELECT DISTINCT ON (location_id, dates, pull_id) * FROM forecast_history
        WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00')
),
errors AS (
  SELECT o.lead_day, n.temperature - o.temperature AS error
  FROM known n JOIN known o ON n.location_id = o.location_id AND n.dates = o.dates
  WHERE n.age = 1 AND n.lead_day = 0 AND o.age > 1 AND n.dates <= TIMESTAMP '2024-03-10 12:00:00'
    AND n.temperature IS NOT NULL AND o.temperature IS NOT NULL
),
ranges AS (
  SELECT lead_day, quantile_cont(error, 0.1) AS low, quantile_cont(error, 0.9) AS high, count(*) AS past_errors
  FROM errors GROUP BY lead_day
)
SELECT location_id, dates, temperature, k.lead_day, temperature + low AS range_low, temperature + high AS range_high,
       coalesce(past_errors, 0) AS past_errors
FROM known k LEFT JOIN ranges r ON k.lead_day = r.lead_day
WHERE age = 1 AND dates > TIMESTAMP '2024-03-10 12:00:00'
