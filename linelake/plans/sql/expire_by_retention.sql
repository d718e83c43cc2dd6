-- uses: all_records
WITH judged AS (
    SELECT r.*, retention_ms IS NULL OR retention_ms < 0
                OR epoch_us(record_ts) >= epoch_us(TIMESTAMP '2025-09-13 12:00:00') - retention_ms::HUGEINT * 1000 AS stays
    FROM (SELECT $position, min(record_ts) AS record_ts FROM all_records GROUP BY ALL) r
    LEFT JOIN topic_configs USING (topic)
)
SELECT topic, record_partition, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS expired,
       min(record_offset) FILTER (stays) AS first_kept_offset, min(record_ts) FILTER (stays) AS oldest_kept_ts
FROM judged GROUP BY ALL
