-- First against newest temperature per slot forecast by two or more pulls.
WITH d AS (SELECT DISTINCT ON (location_id, dates, pull_id) * FROM forecast_history)
SELECT location_id, dates, count(*) AS vintages, min(retrieval_time) AS first_retrieval,
       max(retrieval_time) AS last_retrieval,
       arg_min_null(temperature, (retrieval_time, pull_id)) AS first_temperature,
       arg_max_null(temperature, (retrieval_time, pull_id)) AS last_temperature,
       arg_max_null(temperature, (retrieval_time, pull_id)) - arg_min_null(temperature, (retrieval_time, pull_id)) AS temperature_change
FROM d GROUP BY location_id, dates HAVING count(*) >= 2
