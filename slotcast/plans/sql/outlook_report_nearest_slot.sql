-- Outlook per subscriber and day from the slot nearest 07:00 local time (earlier on a tie), newest vintage by the cut-off.
WITH subs AS (
    SELECT DISTINCT ul.user_id, ul.location_id
    FROM user_location ul
    JOIN user_detail ud ON ud.user_id = ul.user_id
    JOIN locations l ON l.location_id = ul.location_id
    WHERE ul.is_activated = 1
),
latest AS (
    SELECT * FROM (
        SELECT h.*, row_number() OVER (
            PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) AS rn
        FROM forecast_history h
        WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00'
          AND CAST(dates AS DATE) BETWEEN DATE '2024-03-10' AND DATE '2024-03-14') WHERE rn = 1
),
picked AS (
    SELECT * FROM (
        SELECT l.*, CAST(dates AS DATE) AS day, row_number() OVER (
            PARTITION BY location_id, CAST(dates AS DATE)
            ORDER BY abs(hour(dates) * 3600 + minute(dates) * 60 + second(dates) - 25200), dates) AS pick
        FROM latest l) WHERE pick = 1
)
SELECT s.user_id, p.location_id, p.day, p.temperature, p.feels_like, p.pop, p.humidity, p.wind_speed,
       p.weather_description, p.cloudiness, p.visibility, p.dates, p.retrieval_time
FROM subs s JOIN picked p ON p.location_id = s.location_id
