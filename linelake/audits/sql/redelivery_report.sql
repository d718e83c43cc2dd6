-- uses: all_records
SELECT topic, count(DISTINCT (record_partition, record_offset)) AS records, count(*) - records AS repeated_reads,
       records - count(DISTINCT (record_partition, record_value)) AS retries,
       max(epoch_us(record_ts) - epoch_us(first_ts)) / 1e6 AS longest_retry_seconds
FROM (SELECT *, min(record_ts) OVER (PARTITION BY topic, record_partition, record_value) AS first_ts
      FROM all_records WHERE record_value IS NOT NULL)
GROUP BY topic
