-- Today report: newest vintage (as of the cut-off) of each fixed slot, per active subscription.
WITH subs AS (
    SELECT DISTINCT ul.user_id, ul.location_id
    FROM user_location ul
    JOIN user_detail ud ON ud.user_id = ul.user_id
    JOIN locations l ON l.location_id = ul.location_id
    WHERE ul.is_activated = 1
),
ranked AS (
    SELECT h.*, row_number() OVER (
        PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) AS rn
    FROM forecast_history h
    WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00'
      AND dates IN (TIMESTAMP '2024-03-10 01:00:00', TIMESTAMP '2024-03-10 04:00:00',
                    TIMESTAMP '2024-03-10 07:00:00', TIMESTAMP '2024-03-10 10:00:00',
                    TIMESTAMP '2024-03-10 13:00:00', TIMESTAMP '2024-03-10 16:00:00',
                    TIMESTAMP '2024-03-10 19:00:00', TIMESTAMP '2024-03-10 22:00:00')
)
SELECT s.user_id, s.location_id, r.temperature, r.weather_description, r.humidity,
       r.dates, r.retrieval_time
FROM subs s JOIN ranked r ON r.location_id = s.location_id AND r.rn = 1
ORDER BY s.user_id, s.location_id, r.dates
