-- Every rejected 3-hourly pull with the first failing reason.
WITH earliest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, row_number() OVER (PARTITION BY pull_id ORDER BY landed_at) AS rn
        FROM forecast_pulls p) WHERE rn = 1
),
texts AS (SELECT e.*, CASE WHEN status = 200 THEN body END AS txt FROM earliest e),
parsed AS (
    SELECT x.* EXCLUDE (txt),
           CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                THEN txt::JSON END AS j
    FROM texts x
),
checked AS (
    SELECT p.*,
        CASE WHEN status IS NULL THEN 'no_response'
             WHEN status <> 200 THEN 'http_status'
             WHEN j IS NULL THEN 'bad_json'
             WHEN coalesce(json_type(j->'list'), 'MISSING') <> 'ARRAY' OR json_array_length(j->'list') < 40 THEN 'too_few_slots'
             WHEN coalesce(json_type(j->'city'->'id'), 'MISSING') NOT IN ('BIGINT', 'UBIGINT') OR coalesce(json_type(j->'city'->'timezone'), 'MISSING') NOT IN ('BIGINT', 'UBIGINT')
               OR NOT list_bool_and(list_transform(range(40), lambda i:
                 coalesce(json_type(j->'list'->i->'dt'), 'MISSING') IN ('BIGINT', 'UBIGINT')
                 AND coalesce(json_type(j->'list'->i->'main'->'pressure'), 'MISSING') IN ('BIGINT', 'UBIGINT')
                 AND coalesce(json_type(j->'list'->i->'main'->'sea_level'), 'MISSING') IN ('BIGINT', 'UBIGINT')
                 AND coalesce(json_type(j->'list'->i->'main'->'grnd_level'), 'MISSING') IN ('BIGINT', 'UBIGINT')
                 AND coalesce(json_type(j->'list'->i->'main'->'humidity'), 'MISSING') IN ('BIGINT', 'UBIGINT')
                 AND coalesce(json_type(j->'list'->i->'clouds'->'all'), 'MISSING') IN ('BIGINT', 'UBIGINT')
                 AND coalesce(json_type(j->'list'->i->'wind'->'deg'), 'MISSING') IN ('BIGINT', 'UBIGINT')
                 AND coalesce(json_type(j->'list'->i->'visibility'), 'MISSING') IN ('BIGINT', 'UBIGINT')
                 AND coalesce(json_type(j->'list'->i->'main'->'temp'), 'MISSING') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND coalesce(json_type(j->'list'->i->'main'->'feels_like'), 'MISSING') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND coalesce(json_type(j->'list'->i->'main'->'temp_min'), 'MISSING') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND coalesce(json_type(j->'list'->i->'main'->'temp_max'), 'MISSING') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND coalesce(json_type(j->'list'->i->'wind'->'speed'), 'MISSING') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND coalesce(json_type(j->'list'->i->'wind'->'gust'), 'MISSING') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND coalesce(json_type(j->'list'->i->'pop'), 'MISSING') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND coalesce(json_type(j->'list'->i->'weather'->0->'main'), 'MISSING') = 'VARCHAR'
                 AND coalesce(json_type(j->'list'->i->'weather'->0->'description'), 'MISSING') = 'VARCHAR')) THEN 'invalid_field'
        END AS reason
    FROM parsed p
)
SELECT pull_id, location_id, fetched_at, landed_at, status, reason FROM checked WHERE reason IS NOT NULL
