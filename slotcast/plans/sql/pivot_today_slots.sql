-- Today's slot temperatures as one column per hour.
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
        FROM forecast_history h WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00' AND dates IN (TIMESTAMP '2024-03-10 01:00:00', TIMESTAMP '2024-03-10 04:00:00', TIMESTAMP '2024-03-10 07:00:00', TIMESTAMP '2024-03-10 10:00:00', TIMESTAMP '2024-03-10 13:00:00', TIMESTAMP '2024-03-10 16:00:00', TIMESTAMP '2024-03-10 19:00:00', TIMESTAMP '2024-03-10 22:00:00')) WHERE rn = 1
)
SELECT s.user_id, s.location_id,
       max(CASE WHEN hour(r.dates) = 1 THEN r.temperature END) AS t01,
       max(CASE WHEN hour(r.dates) = 4 THEN r.temperature END) AS t04,
       max(CASE WHEN hour(r.dates) = 7 THEN r.temperature END) AS t07,
       max(CASE WHEN hour(r.dates) = 10 THEN r.temperature END) AS t10,
       max(CASE WHEN hour(r.dates) = 13 THEN r.temperature END) AS t13,
       max(CASE WHEN hour(r.dates) = 16 THEN r.temperature END) AS t16,
       max(CASE WHEN hour(r.dates) = 19 THEN r.temperature END) AS t19,
       max(CASE WHEN hour(r.dates) = 22 THEN r.temperature END) AS t22
FROM subs s JOIN latest r ON r.location_id = s.location_id
GROUP BY s.user_id, s.location_id
