WITH once AS (
    SELECT DISTINCT $position, record_key, record_value FROM internal_records
), loads AS (
    SELECT topic, record_partition, count(*) AS records,
           coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
           count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio, count(DISTINCT record_key) AS distinct_keys
    FROM once GROUP BY topic, record_partition
), tops AS (
    SELECT topic, record_partition, hex(record_key) AS top_key_hex, count(*) AS n
    FROM once WHERE record_key IS NOT NULL GROUP BY topic, record_partition, record_key
    QUALIFY row_number() OVER (PARTITION BY topic, record_partition ORDER BY n DESC, top_key_hex) = 1
)
SELECT loads.*, top_key_hex, coalesce(n, 0) AS top_key_records FROM loads LEFT JOIN tops USING (topic, record_partition)
