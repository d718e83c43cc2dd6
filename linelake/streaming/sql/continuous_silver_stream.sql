-- uses: valid_prices
WITH updates AS (
    SELECT * REPLACE (nullif(lower(league), '') AS league, lower(market) AS market),
           strftime(event_ts, '%Y-%m-%d') AS dt
    FROM valid_prices
)
SELECT $update, dt
FROM updates QUALIFY row_number() OVER (PARTITION BY event_uid, league, dt ORDER BY $newest_first) = 1
