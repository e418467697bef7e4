-- The 07:00 outlook temperatures as one column per day offset.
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
       max(CASE WHEN CAST(r.dates AS DATE) = DATE '2024-03-10' THEN r.temperature END) AS d0,
       max(CASE WHEN CAST(r.dates AS DATE) = DATE '2024-03-11' THEN r.temperature END) AS d1,
       max(CASE WHEN CAST(r.dates AS DATE) = DATE '2024-03-12' THEN r.temperature END) AS d2,
       max(CASE WHEN CAST(r.dates AS DATE) = DATE '2024-03-13' THEN r.temperature END) AS d3,
       max(CASE WHEN CAST(r.dates AS DATE) = DATE '2024-03-14' THEN r.temperature END) AS d4
FROM subs s JOIN latest r ON r.location_id = s.location_id
GROUP BY s.user_id, s.location_id
