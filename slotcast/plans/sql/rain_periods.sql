-- Runs of rainy slots three hours apart, by newest vintages.
WITH latest AS (
    SELECT DISTINCT ON (location_id, dates) * FROM forecast_history
    ORDER BY location_id, dates, retrieval_time DESC, pull_id DESC
),
wet AS (SELECT * FROM latest WHERE rain_3h > 0),
starts AS (
    SELECT w.location_id, w.dates FROM wet w
    ANTI JOIN wet b ON b.location_id = w.location_id AND b.dates = w.dates - INTERVAL 3 HOUR
),
placed AS (
    SELECT w.*, (SELECT max(s.dates) FROM starts s WHERE s.location_id = w.location_id AND s.dates <= w.dates
        AND (epoch(w.dates) - epoch(s.dates))::BIGINT % 10800 = 0) AS period_start
    FROM wet w
)
SELECT location_id, period_start, max(dates) + INTERVAL 3 HOUR AS period_end, count(*) AS slots,
       sum(rain_3h) AS rain_total, max(rain_3h) AS peak_rain, max(pop) AS max_pop
FROM placed GROUP BY location_id, period_start
