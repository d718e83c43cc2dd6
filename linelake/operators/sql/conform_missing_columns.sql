SELECT *, NULL::VARCHAR AS team_id, NULL::VARCHAR AS player_id, NULL::VARCHAR AS model_version,
       NULL::VARCHAR AS source_topic, NULL::INTEGER AS source_partition, NULL::BIGINT AS source_offset
FROM bronze_legacy
