-- uses: storable_bronze
WITH ends(run_end) AS (
    VALUES (TIMESTAMP '2025-09-09 12:00:00'), (TIMESTAMP '2025-09-10 12:00:00'), (TIMESTAMP '2025-09-11 12:00:00')
), runs AS (
    SELECT $update, dt
    FROM storable_bronze JOIN ends ON folder_ts >= run_end - INTERVAL 36 HOUR AND folder_ts < run_end
    QUALIFY row_number() OVER (PARTITION BY run_end, event_uid ORDER BY $newest_first) = 1
        AND event_ts >= run_end - INTERVAL 36 HOUR AND event_ts < run_end
)
SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY event_uid, league, dt ORDER BY $newest_first) = 1
