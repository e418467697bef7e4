-- Max retrieval per slot time over all locations, joined back on (dates, retrieval_time).
WITH m AS (SELECT dates, max(retrieval_time) AS m FROM forecast_history GROUP BY dates)
SELECT h.location_id, h.dates, h.temperature, h.feels_like, h.temp_min, h.temp_max, h.pressure, h.sea_level, h.grnd_level, h.humidity, h.weather_main, h.weather_description, h.cloudiness, h.wind_speed, h.wind_direction, h.gust_speed, h.visibility, h.pop, h.rain_3h, h.retrieval_time, h.pull_id
FROM forecast_history h JOIN m ON h.dates = m.dates AND h.retrieval_time = m.m
