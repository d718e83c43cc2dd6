-- uses: numbered_quotes, utc_games
SELECT $series, count(*) AS quotes,
       min(event_ts) AS open_ts, arg_min(odds, n) AS open_odds, arg_min(p, n) AS open_p,
       max(event_ts) AS close_ts, arg_max(odds, n) AS close_odds, arg_max(p, n) AS close_p
FROM numbered_quotes JOIN utc_games USING (game_id)
WHERE event_ts < start_ts GROUP BY ALL
