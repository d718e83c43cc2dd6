-- uses: numbered_quotes
WITH moves AS (
    SELECT *, lag(odds) OVER w AS previous_odds, round(abs(p - lag(p) OVER w), 9) AS move_size
    FROM numbered_quotes WINDOW w AS (PARTITION BY series_no ORDER BY n)
)
SELECT league, dt,
       (row_number() OVER (PARTITION BY league, dt ORDER BY move_size DESC, event_ts, event_uid))::INTEGER AS move_rank,
       event_uid, event_ts, $series, previous_odds, odds, move_size
FROM moves WHERE move_size > 0 QUALIFY move_rank <= 20
