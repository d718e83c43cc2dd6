-- uses: valid_prices
WITH measured AS (
    SELECT topic, record_partition,
           epoch_ms(max(event_ts) OVER (PARTITION BY topic, record_partition ORDER BY record_offset))
               - epoch_ms(event_ts) AS lateness
    FROM valid_prices
)
SELECT topic, record_partition, count(*) AS records, count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness > 60000) AS over_minute, count(*) FILTER (lateness > 3600000) AS over_hour,
       max(lateness) AS max_lateness_ms
FROM measured GROUP BY ALL
