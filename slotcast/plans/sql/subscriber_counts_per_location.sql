-- Subscribed and actively subscribed users per location.
SELECT location_id, count(DISTINCT user_id) AS subscribers,
       count(DISTINCT CASE WHEN is_activated = 1 THEN user_id END) AS active_subscribers
FROM user_location GROUP BY location_id
