-- uses: silver_latest_view
WITH published AS (
    SELECT event_uid, 'odds.updates.internal.' || league AS out_topic, game_id AS out_key,
           make_timestamp(epoch_us(event_ts) - (epoch_us(event_ts) % 1000 + 1000) % 1000) AS published_ts, odds,
           concat_ws(',', 'event_ts,event_uid,game_id', if(ingest_ts NOTNULL, 'ingest_ts', NULL), 'league,market',
                     if(model_version NOTNULL, 'model_version', NULL), 'odds', if(player_id NOTNULL, 'player_id', NULL),
                     if(source_offset NOTNULL, 'source_offset', NULL),
                     if(source_partition NOTNULL, 'source_partition', NULL),
                     if(source_topic NOTNULL, 'source_topic', NULL), if(team_id NOTNULL, 'team_id', NULL)) AS field_names
    FROM silver_latest_view WHERE league <> '' AND game_id NOTNULL AND market NOTNULL AND isfinite(odds)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY out_topic, out_key ORDER BY published_ts, event_uid) AS game_seq FROM published
)
SELECT event_uid, out_topic, out_key, game_seq, published_ts AS event_ts, numbered.odds, field_names
FROM silver_latest_view LEFT JOIN numbered USING (event_uid)
