-- The newest vintage of every slot among those retrieved by each morning's 06:00.
WITH mornings AS (
    SELECT DISTINCT h.*, CASE WHEN retrieval_time <= date_trunc('day', retrieval_time) + INTERVAL 6 HOUR
        THEN retrieval_time::DATE ELSE retrieval_time::DATE + 1 END AS morning
    FROM forecast_history h
)
SELECT * EXCLUDE (morning) FROM mornings
QUALIFY row_number() OVER (PARTITION BY location_id, dates, morning ORDER BY retrieval_time DESC, pull_id DESC) = 1
