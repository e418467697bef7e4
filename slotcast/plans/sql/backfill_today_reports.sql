-- Today reports replayed for 1-7 March 2024, each as known at 06:00 that morning.
WITH subs AS (
    SELECT DISTINCT ul.user_id, ul.location_id
    FROM user_location ul
    JOIN user_detail ud ON ud.user_id = ul.user_id
    JOIN locations l ON l.location_id = ul.location_id
    WHERE ul.is_activated = 1
),
ranked AS (
    SELECT h.*, CAST(h.dates AS DATE) AS report_date, row_number() OVER (
        PARTITION BY CAST(h.dates AS DATE), location_id, dates ORDER BY retrieval_time DESC, pull_id DESC) AS rn
    FROM forecast_history h
    WHERE dates IN (TIMESTAMP '2024-03-01 01:00:00', TIMESTAMP '2024-03-01 04:00:00', TIMESTAMP '2024-03-01 07:00:00', TIMESTAMP '2024-03-01 10:00:00', TIMESTAMP '2024-03-01 13:00:00', TIMESTAMP '2024-03-01 16:00:00', TIMESTAMP '2024-03-01 19:00:00', TIMESTAMP '2024-03-01 22:00:00', TIMESTAMP '2024-03-02 01:00:00', TIMESTAMP '2024-03-02 04:00:00', TIMESTAMP '2024-03-02 07:00:00', TIMESTAMP '2024-03-02 10:00:00', TIMESTAMP '2024-03-02 13:00:00', TIMESTAMP '2024-03-02 16:00:00', TIMESTAMP '2024-03-02 19:00:00', TIMESTAMP '2024-03-02 22:00:00', TIMESTAMP '2024-03-03 01:00:00', TIMESTAMP '2024-03-03 04:00:00', TIMESTAMP '2024-03-03 07:00:00', TIMESTAMP '2024-03-03 10:00:00', TIMESTAMP '2024-03-03 13:00:00', TIMESTAMP '2024-03-03 16:00:00', TIMESTAMP '2024-03-03 19:00:00', TIMESTAMP '2024-03-03 22:00:00', TIMESTAMP '2024-03-04 01:00:00', TIMESTAMP '2024-03-04 04:00:00', TIMESTAMP '2024-03-04 07:00:00', TIMESTAMP '2024-03-04 10:00:00', TIMESTAMP '2024-03-04 13:00:00', TIMESTAMP '2024-03-04 16:00:00', TIMESTAMP '2024-03-04 19:00:00', TIMESTAMP '2024-03-04 22:00:00', TIMESTAMP '2024-03-05 01:00:00', TIMESTAMP '2024-03-05 04:00:00', TIMESTAMP '2024-03-05 07:00:00', TIMESTAMP '2024-03-05 10:00:00', TIMESTAMP '2024-03-05 13:00:00', TIMESTAMP '2024-03-05 16:00:00', TIMESTAMP '2024-03-05 19:00:00', TIMESTAMP '2024-03-05 22:00:00', TIMESTAMP '2024-03-06 01:00:00', TIMESTAMP '2024-03-06 04:00:00', TIMESTAMP '2024-03-06 07:00:00', TIMESTAMP '2024-03-06 10:00:00', TIMESTAMP '2024-03-06 13:00:00', TIMESTAMP '2024-03-06 16:00:00', TIMESTAMP '2024-03-06 19:00:00', TIMESTAMP '2024-03-06 22:00:00', TIMESTAMP '2024-03-07 01:00:00', TIMESTAMP '2024-03-07 04:00:00', TIMESTAMP '2024-03-07 07:00:00', TIMESTAMP '2024-03-07 10:00:00', TIMESTAMP '2024-03-07 13:00:00', TIMESTAMP '2024-03-07 16:00:00', TIMESTAMP '2024-03-07 19:00:00', TIMESTAMP '2024-03-07 22:00:00')
      AND retrieval_time <= CAST(CAST(h.dates AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR)
SELECT r.report_date, s.user_id, s.location_id, r.temperature, r.weather_description, r.humidity,
       r.dates, r.retrieval_time
FROM subs s JOIN ranked r ON r.location_id = s.location_id AND r.rn = 1
