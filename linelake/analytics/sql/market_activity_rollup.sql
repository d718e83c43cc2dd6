SELECT (3 - grouping(league) - grouping(dt) - grouping(family))::INTEGER AS detail, league, dt, family,
       count(*) AS updates, count(DISTINCT game_id) AS games, count(DISTINCT player_id) AS players
FROM (SELECT *, string_split(market, '_')[1] AS family FROM silver_odds)
GROUP BY ROLLUP (league, dt, family)
