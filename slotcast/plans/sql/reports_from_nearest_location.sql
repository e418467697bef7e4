WITH slots AS (
  SELECT location_id, dates, temperature, weather_description, humidity, retrieval_time
  FROM forecast_history
  WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00' AND CAST(dates AS DATE) = DATE '2024-03-10'
  QUALIFY row_number() OVER (PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) = 1
),
subs AS (
  SELECT DISTINCT ul.user_id, ul.location_id
  FROM user_location ul JOIN user_detail u USING (user_id) JOIN locations l USING (location_id)
  WHERE ul.is_activated = 1
),
covered AS (SELECT * FROM locations WHERE location_id IN (SELECT location_id FROM slots)),
missing AS (
  SELECT * FROM locations
  WHERE location_id IN (SELECT location_id FROM subs) AND location_id NOT IN (SELECT location_id FROM slots)
),
nearest AS (
  SELECT m.location_id, c.location_id AS source_location_id,
         2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(c.lat - m.lat) / 2), 2)
           + cos(radians(m.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - m.lon) / 2), 2)))) AS distance_km
  FROM missing m CROSS JOIN covered c
  QUALIFY row_number() OVER (PARTITION BY m.location_id ORDER BY distance_km, c.location_id) = 1
)
SELECT s.user_id, s.location_id, n.source_location_id, n.distance_km, h.dates, h.temperature,
       h.weather_description, h.humidity, h.retrieval_time
FROM subs s JOIN nearest n USING (location_id) JOIN slots h ON h.location_id = n.source_location_id
