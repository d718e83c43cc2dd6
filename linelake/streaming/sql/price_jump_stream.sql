-- uses: valid_prices
WITH ticks AS (
    SELECT * REPLACE (lower(market) AS market),
           CASE WHEN odds > 0 THEN 100 / (odds + 100) ELSE odds / (odds - 100) END AS p
    FROM valid_prices WHERE isfinite(odds) AND abs(odds) >= 100
)
SELECT $position, $series, event_ts, lag(odds) OVER w AS previous_odds, odds
FROM ticks
WINDOW w AS (PARTITION BY $series ORDER BY event_ts, ingest_ts NULLS FIRST, record_offset, record_partition, topic)
QUALIFY event_ts <= lag(event_ts) OVER w + INTERVAL 5 MINUTE AND abs(round(p - lag(p) OVER w, 9)) >= 0.1
