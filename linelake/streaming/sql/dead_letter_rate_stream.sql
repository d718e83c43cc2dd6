-- uses: distinct_records
SELECT topic, time_bucket(INTERVAL 15 MINUTE, record_ts) AS window_start, count(*) AS records,
       count(*) FILTER (reason = 'malformed') AS malformed, count(*) FILTER (reason = 'mistyped') AS mistyped,
       count(*) FILTER (reason = 'missing_field') AS missing_field, count(reason) / count(*) AS dead_share
FROM distinct_records WHERE subject = 'vendor' AND is_taken GROUP BY 1, 2
