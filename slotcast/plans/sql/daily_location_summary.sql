-- Daily summary per location from the newest vintages.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT h.*, row_number() OVER (
            PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) AS rn
        FROM forecast_history h ) WHERE rn = 1
)
SELECT location_id, CAST(dates AS DATE) AS day, count(*) AS slots, min(temp_min) AS min_temp,
       max(temp_max) AS max_temp, avg(temperature) AS mean_temperature, sum(rain_3h) AS rain_total,
       max(wind_speed) AS max_wind, avg(humidity) AS mean_humidity
FROM latest GROUP BY 1, 2
