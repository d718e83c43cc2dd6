-- uses: all_records
WITH ends AS (
    SELECT topic, record_partition, max(record_offset) + 1 AS end_offset FROM all_records GROUP BY ALL
), lags AS (
    SELECT consumer_group, topic, greatest(coalesce(end_offset - next_offset, 0), 0) AS lag
    FROM consumer_commits LEFT JOIN ends USING (topic, record_partition)
    QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, record_partition
                               ORDER BY commit_ts DESC, next_offset DESC) = 1
)
SELECT consumer_group, topic, count(*) AS committed_partitions, sum(lag)::BIGINT AS total_lag, max(lag) AS max_lag,
       sum(lag) > 1000 AS over_threshold
FROM lags GROUP BY consumer_group, topic
