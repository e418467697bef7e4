WITH RECURSIVE newest AS (
  SELECT location_id, dates, rain_3h FROM forecast_history
  QUALIFY row_number() OVER (PARTITION BY location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) = 1
),
wet AS (
  SELECT n.dates - to_seconds(o.utc_offset) AS slot_start, location_id, rain_3h, radians(lat) AS lat, radians(lon) AS lon
  FROM newest n JOIN locations USING (location_id) JOIN location_offsets o USING (location_id)
  WHERE rain_3h > 0
),
links AS (
  SELECT a.slot_start, a.location_id AS a, b.location_id AS b
  FROM wet a JOIN wet b ON a.slot_start = b.slot_start AND a.location_id <> b.location_id
  WHERE 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 200
),
reached AS (
  SELECT slot_start, location_id, location_id AS other FROM wet
  UNION
  SELECT r.slot_start, r.location_id, l.b FROM reached r JOIN links l ON r.slot_start = l.slot_start AND r.other = l.a
)
SELECT w.slot_start, w.location_id, w.rain_3h, min(r.other) AS area_id, count(*) AS area_locations,
       max(o.rain_3h) AS area_peak_rain
FROM wet w JOIN reached r USING (slot_start, location_id)
JOIN wet o ON o.slot_start = r.slot_start AND o.location_id = r.other
GROUP BY ALL
