-- uses: valid_prices
-- What the redelivery filter passes, but for the offset, which may be that of any copy.
SELECT DISTINCT topic, record_partition, sha256(record_value) AS value_sha256, event_uid, event_ts, odds
FROM valid_prices
