-- Landings and pulls per UTC fetch day and status.
WITH d AS (SELECT DISTINCT pull_id, location_id, fetched_at, landed_at, status FROM forecast_pulls)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, status, count(*) AS landings,
       count(DISTINCT pull_id) AS pulls
FROM d GROUP BY 1, 2
