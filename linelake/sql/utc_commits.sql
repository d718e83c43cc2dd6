SELECT * REPLACE (commit_ts AT TIME ZONE 'UTC' AS commit_ts) FROM consumer_commits
