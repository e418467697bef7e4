-- Daily low and high per location from the newest vintages.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT h.*, row_number() OVER (
            PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) AS rn
        FROM forecast_history h ) WHERE rn = 1
)
SELECT location_id, CAST(dates AS DATE) AS day, min(temp_min) AS low, max(temp_max) AS high,
       count(*) AS slots
FROM latest GROUP BY 1, 2
