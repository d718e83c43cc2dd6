-- uses: typed_bronze
WITH windows(since, window_start, window_end) AS (
    VALUES ('hour-1', TIMESTAMP '2025-09-11 10:00:00', TIMESTAMP '2025-09-11 11:00:00'),
           ('hour-12', TIMESTAMP '2025-09-10 23:00:00', TIMESTAMP '2025-09-11 11:00:00'),
           ('day-1', TIMESTAMP '2025-09-10 00:00:00', TIMESTAMP '2025-09-11 00:00:00'),
           ('day-3', TIMESTAMP '2025-09-08 00:00:00', TIMESTAMP '2025-09-11 00:00:00'),
           ('2025-09-08T14:30:00+02:00', TIMESTAMP '2025-09-08 12:30:00', TIMESTAMP '2025-09-11 11:10:00')
)
SELECT since, dt, hour, window_start, window_end, count(*) AS row_count
FROM typed_bronze JOIN windows ON folder_ts < window_end AND folder_ts + INTERVAL 1 HOUR > window_start
GROUP BY ALL
