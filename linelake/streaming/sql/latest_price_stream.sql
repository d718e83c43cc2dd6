-- uses: valid_prices
SELECT $series, event_uid, event_ts, ingest_ts, odds, model_version
FROM (SELECT * REPLACE (lower(market) AS market) FROM valid_prices)
QUALIFY row_number() OVER (PARTITION BY $series
                           ORDER BY event_ts DESC, ingest_ts DESC, record_offset DESC, record_partition DESC,
                                    topic DESC) = 1
