-- Pulls with at least one row stored more than once.
WITH r AS (SELECT pull_id, dates, count(*) AS c, min(location_id) AS loc, min(retrieval_time) AS rt
           FROM forecast_history GROUP BY pull_id, dates)
SELECT pull_id, min(loc) AS location_id, min(rt) AS retrieval_time, count(*) AS slots, max(c) AS copies
FROM r GROUP BY pull_id HAVING max(c) > 1
