-- uses: stored_silver
SELECT league, dt, market, count(*) AS updates, count(DISTINCT game_id) AS games,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM stored_silver GROUP BY ALL
