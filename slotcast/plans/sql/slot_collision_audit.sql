-- Slot and retrieval-time pairs held by several locations.
SELECT dates, retrieval_time, count(DISTINCT location_id) AS locations
FROM forecast_history GROUP BY 1, 2 HAVING count(DISTINCT location_id) >= 2
