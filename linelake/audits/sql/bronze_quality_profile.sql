SELECT dt, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(*) FILTER (v = '') AS empty_count, count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_count,
       count(DISTINCT v) AS distinct_count, count(DISTINCT trim(lower(v), ' ')) AS distinct_folded,
       max(length(v))::INTEGER AS max_length
FROM bronze_odds
UNPIVOT INCLUDE NULLS (v FOR column_name IN (event_uid, event_ts, ingest_ts, league, game_id, team_id, player_id,
                                             market, odds, model_version, source_topic, internal_notes))
GROUP BY dt, column_name
