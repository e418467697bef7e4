-- Slots whose newest vintage at 12:00 differs from the one at 06:00 on 2024-03-10.
WITH g AS (
    SELECT location_id, dates,
           arg_max_null(pull_id, (retrieval_time, pull_id))
               FILTER (WHERE retrieval_time <= TIMESTAMP '2024-03-10 06:00:00') AS previous_pull_id,
           arg_max_null(pull_id, (retrieval_time, pull_id)) AS pull_id,
           arg_max_null(retrieval_time, (retrieval_time, pull_id)) AS retrieval_time,
           arg_max_null(temperature, (retrieval_time, pull_id)) AS temperature
    FROM forecast_history
    WHERE retrieval_time <= TIMESTAMP '2024-03-10 12:00:00'
    GROUP BY location_id, dates
)
SELECT * FROM g WHERE previous_pull_id IS NULL OR previous_pull_id <> pull_id
