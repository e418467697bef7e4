-- Exact median and 90th percentile landing delay per UTC landing day.
WITH d AS (SELECT DISTINCT pull_id, location_id, fetched_at, landed_at, status FROM forecast_pulls),
v AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date,
             list_sort(list((epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6)) AS t, count(*) AS n
      FROM d GROUP BY 1)
SELECT landed_date, n, t[CAST(greatest(ceil(0.5 * n), 1) AS BIGINT)] AS p50_lag,
       t[CAST(greatest(ceil(0.9 * n), 1) AS BIGINT)] AS p90_lag
FROM v
