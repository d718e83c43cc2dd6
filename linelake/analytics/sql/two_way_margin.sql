-- uses: numbered_quotes
WITH sides AS (
    SELECT *, string_split(market, '_') AS part
    FROM numbered_quotes WHERE regexp_full_match(market, '[a-z]+_(over|under)_[0-9]+_5')
), paired AS (
    SELECT a.game_id, a.part[1] AS stat, a.p + b.p AS overround
    FROM sides a JOIN sides b
        ON a.game_id = b.game_id AND a.team_id IS NOT DISTINCT FROM b.team_id
       AND a.player_id IS NOT DISTINCT FROM b.player_id
       AND a.part[1] = b.part[1] AND a.part[2] <> b.part[2] AND a.part[3] = b.part[3]
       AND b.event_ts BETWEEN a.event_ts - INTERVAL 5 MINUTE AND a.event_ts
    QUALIFY b.n = max(b.n) OVER (PARTITION BY a.series_no, a.n)
)
SELECT game_id, stat, count(*) AS pairs, avg(overround) AS mean_overround, min(overround) AS min_overround,
       count(*) FILTER (round(overround, 9) < 1) AS arbitrages
FROM paired GROUP BY ALL
