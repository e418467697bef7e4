-- Location catalogue from the most recently fetched city block of every city.id.
WITH ok AS (
    SELECT pull_id, fetched_at, body::JSON AS j
    FROM forecast_pulls
    WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
blocks AS (
    SELECT pull_id, fetched_at, (j->'city'->>'id')::BIGINT AS location_id,
           CASE WHEN json_type(j->'city'->'name') = 'VARCHAR' THEN j->'city'->>'name' END AS name,
           CASE WHEN json_type(j->'city'->'country') = 'VARCHAR' THEN j->'city'->>'country' END AS country_code,
           CASE WHEN json_type(j->'city'->'coord'->'lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (j->'city'->'coord'->'lat')::DOUBLE END AS lat,
           CASE WHEN json_type(j->'city'->'coord'->'lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (j->'city'->'coord'->'lon')::DOUBLE END AS lon,
           CASE WHEN json_type(j->'city'->'timezone') IN ('BIGINT', 'UBIGINT')
                THEN (j->'city'->'timezone')::INTEGER END AS timezone
    FROM ok
    WHERE coalesce(json_type(j->'city'->'id'), 'MISSING') IN ('BIGINT', 'UBIGINT')
)
SELECT location_id, arg_max_null(name, (fetched_at, pull_id)) AS name,
       arg_max_null(country_code, (fetched_at, pull_id)) AS country_code,
       arg_max_null(lat, (fetched_at, pull_id)) AS lat, arg_max_null(lon, (fetched_at, pull_id)) AS lon,
       arg_max_null(timezone, (fetched_at, pull_id)) AS timezone, count(DISTINCT pull_id) AS pulls
FROM blocks GROUP BY location_id
