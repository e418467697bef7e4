-- Ten hottest locations per day by daily high.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT h.*, row_number() OVER (
            PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) AS rn
        FROM forecast_history h ) WHERE rn = 1
),
hi AS (SELECT location_id, CAST(dates AS DATE) AS day, max(temp_max) AS high
       FROM latest GROUP BY 1, 2 HAVING max(temp_max) IS NOT NULL),
rk AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY high DESC, location_id) AS INTEGER) AS rank,
              location_id, high FROM hi)
SELECT * FROM rk WHERE rank <= 10
