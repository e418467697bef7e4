-- Responses landed more than a day after their fetch, and whether history holds the pull.
SELECT DISTINCT p.pull_id, p.location_id, p.fetched_at, p.landed_at,
       (epoch_us(p.landed_at) - epoch_us(p.fetched_at)) / 3.6e9 AS lag_hours,
       p.pull_id IN (SELECT pull_id FROM forecast_history) AS in_history
FROM forecast_pulls p
WHERE (epoch_us(p.landed_at) - epoch_us(p.fetched_at)) / 3.6e9 > 24
