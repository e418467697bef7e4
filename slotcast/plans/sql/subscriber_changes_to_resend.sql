-- Subscriptions whose today report changed between 06:00 and 12:00: today's fixed slots with a new newest vintage.
WITH subs AS (
    SELECT DISTINCT ul.user_id, ul.location_id
    FROM user_location ul
    JOIN user_detail ud ON ud.user_id = ul.user_id
    JOIN locations l ON l.location_id = ul.location_id
    WHERE ul.is_activated = 1
),
g AS (
    SELECT location_id, dates,
           arg_max_null(pull_id, (retrieval_time, pull_id))
               FILTER (WHERE retrieval_time <= TIMESTAMP '2024-03-10 06:00:00') AS previous_pull_id,
           arg_max_null(pull_id, (retrieval_time, pull_id)) AS pull_id
    FROM forecast_history
    WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00'
      AND dates IN (TIMESTAMP '2024-03-10 01:00:00', TIMESTAMP '2024-03-10 04:00:00',
                    TIMESTAMP '2024-03-10 07:00:00', TIMESTAMP '2024-03-10 10:00:00',
                    TIMESTAMP '2024-03-10 13:00:00', TIMESTAMP '2024-03-10 16:00:00',
                    TIMESTAMP '2024-03-10 19:00:00', TIMESTAMP '2024-03-10 22:00:00')
    GROUP BY location_id, dates
),
c AS (
    SELECT location_id, CAST(count(*) AS INTEGER) AS changed_slots FROM g
    WHERE previous_pull_id IS NULL OR previous_pull_id <> pull_id GROUP BY location_id
)
SELECT s.user_id, s.location_id, c.changed_slots FROM subs s JOIN c ON c.location_id = s.location_id
