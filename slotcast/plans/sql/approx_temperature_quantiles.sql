-- Exact 10th, 50th and 90th temperature percentiles per country and day.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT h.*, row_number() OVER (
            PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) AS rn
        FROM forecast_history h ) WHERE rn = 1
),
v AS (SELECT l.country, CAST(r.dates AS DATE) AS day, list_sort(list(r.temperature)) AS t, count(*) AS n
      FROM latest r JOIN locations l ON l.location_id = r.location_id
      WHERE r.temperature IS NOT NULL GROUP BY 1, 2)
SELECT country, day, n, t[CAST(greatest(ceil(0.1 * n), 1) AS BIGINT)] AS p10,
       t[CAST(greatest(ceil(0.5 * n), 1) AS BIGINT)] AS p50,
       t[CAST(greatest(ceil(0.9 * n), 1) AS BIGINT)] AS p90
FROM v
