-- uses: numbered_quotes
SELECT $series, time_bucket(INTERVAL 5 MINUTE, event_ts) AS bar_start,
       arg_min(p, n) AS open_p, max(p) AS high_p, min(p) AS low_p, arg_max(p, n) AS close_p, count(*) AS quotes
FROM numbered_quotes GROUP BY ALL
