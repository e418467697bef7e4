-- Distinct condition texts with their title-cased display form and frequency.
SELECT weather_description, CASE WHEN weather_description IS NULL THEN NULL ELSE array_to_string(list_transform(
    regexp_extract_all(weather_description, '(\p{L}+|\P{L}+)'),
    lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '') END AS display, count(*) AS occurrences
FROM forecast_history WHERE weather_description IS NOT NULL GROUP BY weather_description
