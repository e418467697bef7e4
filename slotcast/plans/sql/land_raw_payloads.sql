-- Every landed row of both feeds, copies included, with its feed and UTC fetch date.
SELECT '3h' AS feed, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
       pull_id, location_id, fetched_at, landed_at, status, body
FROM forecast_pulls
UNION ALL
SELECT 'daily' AS feed, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
       pull_id, location_id, fetched_at, landed_at, status, body
FROM daily_pulls
