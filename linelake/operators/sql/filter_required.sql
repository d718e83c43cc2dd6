SELECT * FROM bronze_legacy WHERE event_uid IS NOT NULL AND event_ts IS NOT NULL AND odds IS NOT NULL
