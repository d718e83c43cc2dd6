-- uses: curate_silver, stored_silver
WITH written AS (
    SELECT *, true AS replaced FROM curate_silver
    UNION ALL
    SELECT s.*, false FROM stored_silver s
    ANTI JOIN curate_silver c ON c.league IS NOT DISTINCT FROM s.league AND c.dt = s.dt
)
SELECT league, dt, replaced, count(*) AS row_count, count(DISTINCT game_id) AS games,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM written GROUP BY ALL
