-- Today's slots whose newest vintage gives at least a 0.7 chance of rain, per subscriber.
WITH subs AS (
    SELECT DISTINCT ul.user_id, ul.location_id
    FROM user_location ul
    JOIN user_detail ud ON ud.user_id = ul.user_id
    JOIN locations l ON l.location_id = ul.location_id
    WHERE ul.is_activated = 1
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT h.*, row_number() OVER (
            PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) AS rn
        FROM forecast_history h WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00' AND CAST(dates AS DATE) = DATE '2024-03-10') WHERE rn = 1
)
SELECT s.user_id, s.location_id, r.dates, r.pop, r.rain_3h, r.weather_description, r.retrieval_time
FROM subs s JOIN latest r ON r.location_id = s.location_id WHERE r.pop >= 0.7
