-- Active subscriptions in one country, compared exactly.
SELECT DISTINCT ul.user_id, ud.user_name, ul.location_id, l.country
FROM user_location ul
JOIN user_detail ud ON ud.user_id = ul.user_id
JOIN locations l ON l.location_id = ul.location_id
WHERE ul.is_activated = 1 AND l.country = 'Viet Nam'
