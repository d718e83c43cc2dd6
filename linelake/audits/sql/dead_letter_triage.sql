-- uses: distinct_records
WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY subject, topic) AS topic_records FROM distinct_records WHERE is_taken
), blamed AS (
    SELECT CASE subject WHEN 'vendor' THEN 'ingest' ELSE 'public' END AS stage, topic, reason, record_ts, topic_records,
           unnest(CASE reason WHEN 'mistyped' THEN mistyped WHEN 'missing_field' THEN lacking
                              ELSE [NULL] END) AS field_name
    FROM taken WHERE reason IS NOT NULL
)
SELECT stage, topic, reason, field_name, count(*) AS records, min(record_ts) AS first_ts, max(record_ts) AS last_ts,
       count(*) / max(topic_records) AS topic_share
FROM blamed GROUP BY stage, topic, reason, field_name
