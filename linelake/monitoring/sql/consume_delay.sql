-- uses: all_records, utc_commits
WITH reads AS (
    SELECT g.consumer_group, r.topic, r.record_ts,
           (SELECT min(commit_ts) FROM utc_commits c
            WHERE c.consumer_group = g.consumer_group AND c.topic = r.topic
              AND c.record_partition = r.record_partition AND c.next_offset > r.record_offset) AS read_ts
    FROM (SELECT $position, min(record_ts) AS record_ts FROM all_records GROUP BY ALL) r
    JOIN (SELECT DISTINCT consumer_group, topic FROM utc_commits) g ON g.topic = r.topic
), waits AS (
    SELECT *, CASE WHEN read_ts IS NOT NULL THEN greatest(epoch_us(read_ts) - epoch_us(record_ts), 0) // 1000 END AS wait
    FROM reads
)
SELECT consumer_group, topic, count(*) AS records, count(*) - count(wait) AS unread, avg(wait) AS mean_wait_ms,
       max(wait) AS max_wait_ms,
       count(*) FILTER (wait > 43200000 OR wait IS NULL AND record_ts < '2025-09-13 00:00:00') AS past_retention
FROM waits GROUP BY consumer_group, topic
