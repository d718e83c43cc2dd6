-- uses: usable_legacy
WITH scanned AS (
    SELECT * REPLACE (nullif(league, '') AS league) FROM usable_legacy WHERE dt >= '2025-09-08' AND dt < '2025-09-12'
)
SELECT $update, strftime(event_ts, '%Y-%m-%d') AS dt
FROM scanned
QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY $newest_first) = 1
    AND event_ts >= '2025-09-08' AND event_ts < '2025-09-12'
