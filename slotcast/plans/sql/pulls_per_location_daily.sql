-- Distinct pulls, stored rows and repeated rows per location and retrieval day.
SELECT location_id, CAST(retrieval_time AS DATE) AS retrieval_day, count(DISTINCT pull_id) AS pulls,
       count(*) AS history_rows, count(*) - count(DISTINCT (dates, pull_id)) AS repeated_rows
FROM forecast_history GROUP BY 1, 2
