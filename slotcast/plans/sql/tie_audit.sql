-- Slots whose newest retrieval time is shared by several distinct pulls.
WITH m AS (SELECT location_id, dates, max(retrieval_time) AS r FROM forecast_history GROUP BY 1, 2)
SELECT h.location_id, h.dates, m.r AS retrieval_time, count(DISTINCT h.pull_id) AS tied_pulls,
       max(h.pull_id) AS winning_pull_id
FROM forecast_history h JOIN m ON h.location_id = m.location_id AND h.dates = m.dates AND h.retrieval_time = m.r
GROUP BY 1, 2, 3 HAVING count(DISTINCT h.pull_id) >= 2
