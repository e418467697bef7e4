-- Every distinct vintage of a slot numbered in retrieval order.
WITH d AS (SELECT DISTINCT ON (location_id, dates, pull_id) location_id, dates, pull_id, retrieval_time, temperature
           FROM forecast_history)
SELECT location_id, dates, pull_id, retrieval_time, temperature,
       CAST(row_number() OVER (PARTITION BY location_id, dates ORDER BY retrieval_time, pull_id) AS INTEGER) AS vintage,
       CAST(count(*) OVER (PARTITION BY location_id, dates) AS INTEGER) AS vintages,
       row_number() OVER (PARTITION BY location_id, dates ORDER BY retrieval_time, pull_id)
         = count(*) OVER (PARTITION BY location_id, dates) AS is_newest
FROM d
