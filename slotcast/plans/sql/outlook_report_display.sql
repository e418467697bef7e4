-- Outlook report in display units.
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
        FROM forecast_history h WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00' AND dates IN (TIMESTAMP '2024-03-10 07:00:00', TIMESTAMP '2024-03-11 07:00:00', TIMESTAMP '2024-03-12 07:00:00', TIMESTAMP '2024-03-13 07:00:00', TIMESTAMP '2024-03-14 07:00:00')) WHERE rn = 1
)
SELECT s.user_id, s.location_id,
       CAST(round_even(r.temperature - CAST(273.15 AS DOUBLE), 0) AS INTEGER) AS temperature,
       CAST(round_even(r.feels_like - CAST(273.15 AS DOUBLE), 0) AS INTEGER) AS feels_like,
       CAST(round_even(r.pop * CAST(100 AS DOUBLE), 0) AS INTEGER) AS pop, r.humidity, r.wind_speed,
       CASE WHEN r.weather_description IS NULL THEN NULL ELSE array_to_string(list_transform(
    regexp_extract_all(r.weather_description, '(\p{L}+|\P{L}+)'),
    lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '') END AS weather_description,
       r.cloudiness, CAST(round_even(r.visibility / CAST(1000 AS DOUBLE), 0) AS INTEGER) AS visibility,
       CAST(r.dates AS DATE) AS dates, r.retrieval_time
FROM subs s JOIN latest r ON r.location_id = s.location_id
