-- uses: utc_silver
SELECT * FROM utc_silver WHERE event_ts >= '2025-09-01' AND event_ts < '2025-09-08'
