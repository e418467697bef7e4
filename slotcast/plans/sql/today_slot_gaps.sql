-- Per subscription, today's fixed slots with no forecast loaded by the cut-off.
WITH subs AS (
    SELECT DISTINCT ul.user_id, ul.location_id
    FROM user_location ul
    JOIN user_detail ud ON ud.user_id = ul.user_id
    JOIN locations l ON l.location_id = ul.location_id
    WHERE ul.is_activated = 1
),
s8 AS (SELECT TIMESTAMP '2024-03-10 01:00:00' AS slot UNION ALL SELECT TIMESTAMP '2024-03-10 04:00:00' AS slot UNION ALL SELECT TIMESTAMP '2024-03-10 07:00:00' AS slot UNION ALL SELECT TIMESTAMP '2024-03-10 10:00:00' AS slot UNION ALL SELECT TIMESTAMP '2024-03-10 13:00:00' AS slot UNION ALL SELECT TIMESTAMP '2024-03-10 16:00:00' AS slot UNION ALL SELECT TIMESTAMP '2024-03-10 19:00:00' AS slot UNION ALL SELECT TIMESTAMP '2024-03-10 22:00:00' AS slot),
have AS (SELECT DISTINCT location_id, dates FROM forecast_history WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00'),
miss AS (SELECT l.location_id, s8.slot FROM (SELECT DISTINCT location_id FROM subs) l CROSS JOIN s8
         WHERE NOT EXISTS (SELECT 1 FROM have WHERE have.location_id = l.location_id AND have.dates = s8.slot))
SELECT s.user_id, s.location_id, CAST(count(*) AS INTEGER) AS missing_slots, min(m.slot) AS first_missing
FROM subs s JOIN miss m ON m.location_id = s.location_id GROUP BY 1, 2
