-- uses: checked_records
-- Each position once, with its payload's fields as columns.
SELECT DISTINCT ON (subject, $position) *,
       text_of['event_uid'] AS event_uid, text_of['event_id'] AS event_id, text_of['event_type'] AS event_type,
       time_of['event_ts'] AS event_ts, time_of['ingest_ts'] AS ingest_ts, text_of['league'] AS league,
       text_of['game_id'] AS game_id, text_of['team_id'] AS team_id, text_of['player_id'] AS player_id,
       text_of['market'] AS market, text_of['model_version'] AS model_version, text_of['supersedes'] AS supersedes,
       number_of['prob'] AS prob, number_of['odds'] AS odds,
       topic AS source_topic, record_partition AS source_partition, record_offset AS source_offset
FROM checked_records
