-- A lossless CSV round trip gives back the history, every copy included.
SELECT location_id, dates, temperature, feels_like, temp_min, temp_max, pressure, sea_level, grnd_level, humidity, weather_main, weather_description, cloudiness, wind_speed, wind_direction, gust_speed, visibility, pop, rain_3h, retrieval_time, pull_id FROM forecast_history
