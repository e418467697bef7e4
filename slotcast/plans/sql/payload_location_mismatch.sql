-- Successful responses whose JSON names an integer city.id other than the requested location.
WITH ok AS (
    SELECT pull_id, location_id, body::JSON AS j
    FROM forecast_pulls
    WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
)
SELECT DISTINCT pull_id, location_id, (j->'city'->>'id')::BIGINT AS city_id
FROM ok
WHERE coalesce(json_type(j->'city'->'id'), 'MISSING') IN ('BIGINT', 'UBIGINT')
  AND (j->'city'->>'id')::BIGINT <> location_id
