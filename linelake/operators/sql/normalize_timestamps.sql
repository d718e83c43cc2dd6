-- uses: typed_bronze
SELECT event_uid, raw_ts, event_ts, ingest_ts FROM typed_bronze
