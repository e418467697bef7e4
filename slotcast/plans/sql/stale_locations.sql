-- Subscribed locations with no load in the 24 hours before the cut-off.
WITH subs AS (
    SELECT DISTINCT ul.user_id, ul.location_id
    FROM user_location ul
    JOIN user_detail ud ON ud.user_id = ul.user_id
    JOIN locations l ON l.location_id = ul.location_id
    WHERE ul.is_activated = 1
),
c AS (SELECT location_id, count(DISTINCT user_id) AS subscribers FROM subs GROUP BY 1),
lr AS (SELECT location_id, max(retrieval_time) AS last_retrieval FROM forecast_history
       WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00' GROUP BY 1)
SELECT c.location_id, lr.last_retrieval, c.subscribers
FROM c LEFT JOIN lr ON lr.location_id = c.location_id
WHERE lr.last_retrieval IS NULL OR lr.last_retrieval < TIMESTAMP '2024-03-10 12:00:00' - INTERVAL 24 HOUR
