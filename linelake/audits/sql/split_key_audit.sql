SELECT topic, hex(record_key) AS key_hex, count(*) AS partitions, sum(n)::BIGINT AS records,
       (sum(n) - max(n))::BIGINT AS stray_records
FROM (SELECT topic, record_key, record_partition, count(DISTINCT record_offset) AS n
      FROM internal_records WHERE record_key IS NOT NULL GROUP BY ALL)
GROUP BY topic, record_key HAVING count(*) > 1
