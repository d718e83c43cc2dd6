-- uses: utc_silver
SELECT * REPLACE (nullif(league, '') AS league) FROM utc_silver
