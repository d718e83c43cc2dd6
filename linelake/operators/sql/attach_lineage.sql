-- uses: checked_records
SELECT text_of['event_uid'] AS event_uid, topic AS source_topic, record_partition AS source_partition,
       record_offset AS source_offset
FROM checked_records WHERE subject = 'internal'
