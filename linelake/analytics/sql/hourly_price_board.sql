-- uses: numbered_quotes
SELECT $series, board_ts, odds, event_uid, event_ts AS quoted_ts
FROM (SELECT *, date_trunc('hour', event_ts) + to_hours(unnest(range(4))) AS board_ts FROM numbered_quotes)
WHERE board_ts - INTERVAL 3 HOUR < event_ts AND event_ts <= board_ts
QUALIFY n = max(n) OVER (PARTITION BY series_no, board_ts)
