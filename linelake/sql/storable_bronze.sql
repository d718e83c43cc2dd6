-- uses: usable_bronze
SELECT * REPLACE (nullif(league, '') AS league, strftime(event_ts, '%Y-%m-%d') AS dt) FROM usable_bronze
