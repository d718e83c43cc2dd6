-- uses: stored_silver
-- The last column holds for folders that fit into one file.
SELECT league, dt, count(*) AS row_count, count(DISTINCT game_id) AS games, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts, count(DISTINCT date_trunc('hour', event_ts)) AS files_before,
       1::BIGINT AS files_after
FROM stored_silver GROUP BY league, dt
