-- uses: numbered_quotes
WITH rungs AS (
    SELECT *, split_part(market, '_', 1) || '_over_' || (TRY_CAST(split_part(market, '_', 3) AS INTEGER) - 1) || '_5'
                  AS lower_market
    FROM numbered_quotes WHERE regexp_full_match(market, '[a-z]+_over_[1-9][0-9]{0,3}_5')
)
SELECT a.event_uid, a.league, a.dt, a.event_ts, a.game_id, a.market, a.odds, a.lower_market, b.odds AS lower_odds,
       b.event_ts AS lower_ts
FROM rungs a JOIN numbered_quotes b
    ON a.game_id = b.game_id AND a.team_id IS NOT DISTINCT FROM b.team_id
   AND a.player_id IS NOT DISTINCT FROM b.player_id AND a.lower_market = b.market
   AND b.event_ts BETWEEN a.event_ts - INTERVAL 10 MINUTE AND a.event_ts
QUALIFY b.n = max(b.n) OVER (PARTITION BY a.series_no, a.n) AND a.p > b.p
