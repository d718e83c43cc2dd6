-- uses: numbered_quotes
SELECT event_uid, league, dt, event_ts, p, count(move) OVER w AS moves,
       sqrt(coalesce(sum(move * move) OVER w, 0)) AS volatility
FROM (SELECT *, p - lag(p) OVER (PARTITION BY series_no ORDER BY n) AS move FROM numbered_quotes)
WINDOW w AS (PARTITION BY series_no ORDER BY event_ts RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND CURRENT ROW)
