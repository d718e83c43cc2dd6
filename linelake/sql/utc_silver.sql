SELECT * REPLACE (event_ts AT TIME ZONE 'UTC' AS event_ts, ingest_ts AT TIME ZONE 'UTC' AS ingest_ts) FROM silver_odds
