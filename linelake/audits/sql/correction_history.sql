-- uses: usable_bronze
WITH versions AS (
    SELECT event_uid, event_ts, league, game_id, market, odds, model_version, min(ingest_ts) AS first_seen
    FROM usable_bronze WHERE event_uid <> '' GROUP BY ALL
)
SELECT event_uid, row_number() OVER w AS version_no, event_ts, odds, lag(odds) OVER w AS previous_odds,
       concat_ws(',', CASE WHEN event_ts IS DISTINCT FROM lag(event_ts) OVER w THEN 'event_ts' END,
                      CASE WHEN league IS DISTINCT FROM lag(league) OVER w THEN 'league' END,
                      CASE WHEN game_id IS DISTINCT FROM lag(game_id) OVER w THEN 'game_id' END,
                      CASE WHEN market IS DISTINCT FROM lag(market) OVER w THEN 'market' END,
                      CASE WHEN odds IS DISTINCT FROM lag(odds) OVER w THEN 'odds' END,
                      CASE WHEN model_version IS DISTINCT FROM lag(model_version) OVER w THEN 'model_version' END
       ) AS changed
FROM versions
WINDOW w AS (PARTITION BY event_uid ORDER BY event_ts, first_seen NULLS FIRST, league NULLS FIRST,
             game_id NULLS FIRST, market NULLS FIRST, odds, model_version NULLS FIRST)
QUALIFY version_no > 1
