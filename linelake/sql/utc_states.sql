SELECT DISTINCT * REPLACE (state_ts AT TIME ZONE 'UTC' AS state_ts) FROM game_states
