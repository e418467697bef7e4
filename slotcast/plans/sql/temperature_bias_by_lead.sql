-- Per-location least-squares line from day-ahead forecasts to the newest vintage.
WITH d AS (SELECT DISTINCT ON (location_id, dates, pull_id) * FROM forecast_history),
n AS (SELECT location_id, dates, arg_max_null(temperature, (retrieval_time, pull_id)) AS nv,
             max((retrieval_time, pull_id)) AS nk
      FROM forecast_history GROUP BY location_id, dates),
p AS (SELECT d.*, n.nv FROM d JOIN n USING (location_id, dates)
      WHERE (d.retrieval_time, d.pull_id) <> n.nk)
, f AS (SELECT location_id, count(*) AS n, regr_intercept(nv, temperature) AS intercept,
             regr_slope(nv, temperature) AS slope, regr_sxx(nv, temperature) AS sxx,
             regr_syy(nv, temperature) AS syy, regr_sxy(nv, temperature) AS sxy
      FROM p WHERE temperature IS NOT NULL AND nv IS NOT NULL
        AND date_diff('microsecond', retrieval_time, dates) >= 24 * 3600000000
        AND date_diff('microsecond', retrieval_time, dates) < 48 * 3600000000
      GROUP BY location_id)
SELECT location_id, n, intercept, slope, sqrt(greatest(syy - sxy * sxy / sxx, 0) / n) AS rmse
FROM f WHERE n >= 2 AND sxx > 0
