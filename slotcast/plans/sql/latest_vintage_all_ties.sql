-- Every distinct pull tied at the newest retrieval time of its slot.
SELECT DISTINCT location_id, dates, temperature, feels_like, temp_min, temp_max, pressure, sea_level, grnd_level, humidity, weather_main, weather_description, cloudiness, wind_speed, wind_direction, gust_speed, visibility, pop, rain_3h, retrieval_time, pull_id FROM (
    SELECT h.*, max(retrieval_time) OVER (PARTITION BY location_id, dates) AS m
    FROM forecast_history h) WHERE retrieval_time = m
