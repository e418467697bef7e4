-- Distinct locations fetched successfully per UTC day (exact count).
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, CAST(count(DISTINCT location_id) AS DOUBLE) AS approx_locations
FROM forecast_pulls WHERE status = 200 GROUP BY 1
