SELECT * REPLACE (start_ts AT TIME ZONE 'UTC' AS start_ts) FROM games
