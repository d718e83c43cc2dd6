-- uses: utc_silver, utc_states
WITH last_writes AS (
    SELECT * FROM utc_states QUALIFY state_id = max(state_id) OVER (PARTITION BY game_id, state_ts)
)
SELECT s.event_uid, s.league, s.dt, s.event_ts, s.game_id, w.state_id, w.state_ts, w.status, w.home_score, w.away_score
FROM utc_silver s ASOF LEFT JOIN last_writes w ON w.game_id = s.game_id AND s.event_ts >= w.state_ts
