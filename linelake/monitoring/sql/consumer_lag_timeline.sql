-- uses: all_records, utc_commits
WITH marks AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2025-09-11 12:05:00', TIMESTAMP '2025-09-13 12:00:00',
                                     INTERVAL 5 MINUTE)) AS mark_ts
    FROM (SELECT DISTINCT consumer_group, topic, record_partition FROM utc_commits)
), ends AS (
    SELECT topic, record_partition, record_ts,
           1 + max(record_offset) OVER (PARTITION BY topic, record_partition ORDER BY record_ts) AS end_offset
    FROM all_records
), positions AS (
    SELECT consumer_group, topic, record_partition, commit_ts, max(next_offset) AS next_offset
    FROM utc_commits GROUP BY ALL
)
SELECT m.consumer_group, mark_ts, sum(greatest(coalesce(end_offset - next_offset, 0), 0))::BIGINT AS total_lag,
       least(greatest(ceil(total_lag / 1000), 3), 12)::INTEGER AS workers
FROM marks m
ASOF LEFT JOIN ends e ON e.topic = m.topic AND e.record_partition = m.record_partition AND mark_ts >= e.record_ts
ASOF LEFT JOIN positions p ON p.consumer_group = m.consumer_group AND p.topic = m.topic
                          AND p.record_partition = m.record_partition AND mark_ts >= p.commit_ts
GROUP BY m.consumer_group, mark_ts
