-- uses: utc_commits
SELECT consumer_group, topic, record_partition, commit_ts, from_offset, to_offset, from_offset - to_offset AS read_again
FROM (SELECT *, lag(to_offset) OVER (PARTITION BY consumer_group, topic, record_partition
                                     ORDER BY commit_ts) AS from_offset
      FROM (SELECT * EXCLUDE (next_offset), max(next_offset) AS to_offset FROM utc_commits GROUP BY ALL))
WHERE to_offset < from_offset
