-- uses: distinct_records
WITH fields AS (
    SELECT subject, topic, record_ts, unnest(members, recursive := true) FROM distinct_records
), census AS (
    SELECT subject, topic, name AS field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS records, min(record_ts) AS first_ts, max(record_ts) AS last_ts
    FROM fields GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM schema_fields f WHERE f.subject = c.subject AND f.field_name = c.field_name) AS registered
FROM census c
