-- Share of earlier vintages whose slot's newest vintage shows rain, by rain-chance decile.
WITH d AS (SELECT DISTINCT ON (location_id, dates, pull_id) * FROM forecast_history),
n AS (SELECT location_id, dates, arg_max_null(rain_3h, (retrieval_time, pull_id)) AS nv,
             max((retrieval_time, pull_id)) AS nk
      FROM forecast_history GROUP BY location_id, dates),
p AS (SELECT d.*, n.nv FROM d JOIN n USING (location_id, dates)
      WHERE (d.retrieval_time, d.pull_id) <> n.nk)
SELECT CAST(least(floor(pop * 10.0), 9) AS INTEGER) AS bucket, count(*) AS pairs, avg(pop) AS mean_pop,
       avg(CASE WHEN nv > 0 THEN 1.0 ELSE 0.0 END) AS rain_rate
FROM p WHERE pop IS NOT NULL AND nv IS NOT NULL GROUP BY 1
