-- Single-user outlook report, slot-time join-back scope: max retrieval per 07:00 slot over the user's locations, joined back on time alone.
WITH mine AS (
    SELECT h.dates, max(h.retrieval_time) AS m
    FROM forecast_history h
    WHERE h.dates IN (TIMESTAMP '2024-03-10 07:00:00', TIMESTAMP '2024-03-11 07:00:00', TIMESTAMP '2024-03-12 07:00:00', TIMESTAMP '2024-03-13 07:00:00', TIMESTAMP '2024-03-14 07:00:00') AND h.location_id IN (
        SELECT ul.location_id FROM user_location ul
        JOIN user_detail ud ON ud.user_id = ul.user_id
        JOIN locations l ON l.location_id = ul.location_id
        WHERE ud.user_name = 'Minh' AND l.country = 'Viet Nam' AND ul.is_activated = 1)
    GROUP BY h.dates
)
SELECT h.location_id, h.temperature, h.feels_like, h.pop, h.humidity, h.wind_speed, h.weather_description, h.cloudiness, h.visibility, h.dates, h.retrieval_time
FROM forecast_history h JOIN mine ON h.dates = mine.dates AND h.retrieval_time = mine.m
