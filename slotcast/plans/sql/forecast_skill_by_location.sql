-- Error of earlier vintages against the newest of the same slot, per location and lead day.
WITH d AS (SELECT DISTINCT ON (location_id, dates, pull_id) * FROM forecast_history),
n AS (SELECT location_id, dates, arg_max_null(temperature, (retrieval_time, pull_id)) AS nv,
             max((retrieval_time, pull_id)) AS nk
      FROM forecast_history GROUP BY location_id, dates),
p AS (SELECT d.*, n.nv FROM d JOIN n USING (location_id, dates)
      WHERE (d.retrieval_time, d.pull_id) <> n.nk)
SELECT location_id, CAST(floor(date_diff('microsecond', retrieval_time, dates) / 86400000000.0) AS INTEGER) AS lead_day,
       count(*) AS pairs, avg(abs(temperature - nv)) AS mean_abs_error, avg(temperature - nv) AS bias
FROM p WHERE date_diff('microsecond', retrieval_time, dates) >= 0
  AND temperature IS NOT NULL AND nv IS NOT NULL
GROUP BY 1, 2
