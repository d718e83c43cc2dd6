-- uses: utc_states
SELECT game_id, state_id, state_ts, status, home_score, away_score
FROM utc_states QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY state_ts DESC, state_id DESC) = 1
