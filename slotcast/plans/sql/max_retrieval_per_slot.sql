-- Newest retrieval time and number of distinct pulls per location and slot.
SELECT location_id, dates, max(retrieval_time) AS max_retrieval_time, count(DISTINCT pull_id) AS vintages
FROM forecast_history GROUP BY location_id, dates
