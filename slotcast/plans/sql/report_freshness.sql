-- Per subscribed location: today's slots with a vintage by the cut-off, and the age of the oldest newest vintage.
WITH subs AS (
    SELECT DISTINCT ul.location_id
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
          AND dates IN (TIMESTAMP '2024-03-10 01:00:00', TIMESTAMP '2024-03-10 04:00:00',
                        TIMESTAMP '2024-03-10 07:00:00', TIMESTAMP '2024-03-10 10:00:00',
                        TIMESTAMP '2024-03-10 13:00:00', TIMESTAMP '2024-03-10 16:00:00',
                        TIMESTAMP '2024-03-10 19:00:00', TIMESTAMP '2024-03-10 22:00:00')) WHERE rn = 1
)
SELECT location_id, count(*) AS slots, min(retrieval_time) AS oldest_retrieval,
       max(retrieval_time) AS newest_retrieval,
       (epoch_us(TIMESTAMP '2024-03-10 12:00:00') - epoch_us(min(retrieval_time))) / 3.6e9 AS max_age_hours
FROM latest WHERE location_id IN (SELECT location_id FROM subs) GROUP BY location_id
