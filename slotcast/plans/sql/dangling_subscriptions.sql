-- Subscription pairs whose user or location does not exist.
SELECT DISTINCT ul.user_id, ul.location_id,
       ul.user_id NOT IN (SELECT user_id FROM user_detail) AS missing_user,
       ul.location_id NOT IN (SELECT location_id FROM locations) AS missing_location
FROM user_location ul
WHERE ul.user_id NOT IN (SELECT user_id FROM user_detail)
   OR ul.location_id NOT IN (SELECT location_id FROM locations)
