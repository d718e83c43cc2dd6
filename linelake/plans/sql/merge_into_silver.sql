-- uses: storable_bronze, stored_silver
WITH fresh AS (
    SELECT $update, dt
    FROM storable_bronze
    WHERE folder_ts >= '2025-09-01' AND folder_ts < '2025-09-11 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY $newest_first) = 1
        AND event_ts >= '2025-09-01' AND event_ts < '2025-09-11 12:00:00'
)
SELECT * FROM (SELECT * FROM fresh UNION ALL SELECT * FROM stored_silver)
QUALIFY row_number() OVER (PARTITION BY event_uid, league, dt ORDER BY $newest_first) = 1
