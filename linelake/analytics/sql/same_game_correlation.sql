-- uses: home_moneylines
WITH closes AS (
    SELECT series_no, $series, time_bucket(INTERVAL 15 MINUTE, event_ts) AS slot, arg_max(p, n) AS p
    FROM numbered_quotes GROUP BY ALL
), changes AS (
    SELECT a.*, a.p - b.p AS change
    FROM closes a JOIN closes b ON a.series_no = b.series_no AND a.slot = b.slot + INTERVAL 15 MINUTE
)
SELECT g.league, regexp_replace(o.market, '[0-9_]+\z', '') AS kind,
       CASE o.team_id WHEN g.home_team_id THEN 'home' WHEN g.away_team_id THEN 'away' ELSE 'none' END AS side,
       count(*) AS pairs,
       CASE WHEN min(round(o.change, 9)) < max(round(o.change, 9)) AND min(round(h.change, 9)) < max(round(h.change, 9))
            THEN corr(o.change, h.change) END AS correlation
FROM changes h
JOIN changes o ON o.game_id = h.game_id AND o.slot = h.slot AND o.series_no <> h.series_no
JOIN games g ON g.game_id = h.game_id
WHERE h.series_no IN (SELECT series_no FROM home_moneylines)
GROUP BY 1, 2, 3
