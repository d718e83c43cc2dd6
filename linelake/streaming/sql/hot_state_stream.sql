-- uses: utc_states
SELECT game_id, last(state_id ORDER BY state_ts, state_id) AS state_id, max(state_ts) AS state_ts,
       last(status ORDER BY state_ts, state_id) FILTER (status IS NOT NULL) AS status,
       last(home_score ORDER BY state_ts, state_id) FILTER (has_score) AS home_score,
       last(away_score ORDER BY state_ts, state_id) FILTER (has_score) AS away_score
FROM (SELECT *, home_score IS NOT NULL AND away_score IS NOT NULL AS has_score FROM utc_states)
GROUP BY game_id
