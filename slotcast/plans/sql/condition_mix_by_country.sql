-- Share of slots per condition group per country and day, from the newest vintages.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT h.*, row_number() OVER (
            PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) AS rn
        FROM forecast_history h ) WHERE rn = 1
),
c AS (SELECT l.country, CAST(r.dates AS DATE) AS day, r.weather_main, count(*) AS slots
      FROM latest r JOIN locations l ON l.location_id = r.location_id GROUP BY 1, 2, 3)
SELECT country, day, weather_main, slots,
       slots / sum(slots) OVER (PARTITION BY country, day) AS share
FROM c
