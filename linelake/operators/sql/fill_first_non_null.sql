-- uses: typed_bronze
SELECT event_uid, source_offset, coalesce(event_ts, ingest_ts, folder_ts) AS effective_ts,
       CASE WHEN event_ts IS NOT NULL THEN 'event' WHEN ingest_ts IS NOT NULL THEN 'ingest'
            ELSE 'folder' END AS ts_source,
       coalesce(player_id, team_id, game_id) AS subject_id
FROM typed_bronze
