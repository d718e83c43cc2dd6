-- uses: storable_bronze
SELECT $update, dt
FROM storable_bronze
WHERE folder_ts >= '2025-09-08 12:00:00' AND folder_ts < '2025-09-11 12:00:00'
QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY $newest_first) = 1
    AND event_ts >= '2025-09-08 12:00:00' AND event_ts < '2025-09-11 12:00:00'
