-- uses: distinct_records, headers_from_value
SELECT r.topic, r.record_partition, r.record_offset,
       'raw.events.' || CASE WHEN reason IS NULL THEN suffix ELSE 'dlq' END AS out_topic, reason,
       CASE WHEN reason IS NULL THEN game_id END AS out_key,
       header_league, header_game_id, header_event_id, header_model_version
FROM distinct_records r
LEFT JOIN (SELECT DISTINCT * FROM headers_from_value) h
    ON r.reason IS NULL AND h.topic = r.topic AND h.record_partition = r.record_partition
   AND h.record_offset = r.record_offset
WHERE subject = 'vendor' AND is_taken
