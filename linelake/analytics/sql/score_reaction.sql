-- uses: home_moneylines, utc_states
WITH scores AS (
    SELECT * FROM utc_states
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND game_id IN (SELECT game_id FROM home_moneylines)
    QUALIFY state_id = max(state_id) OVER (PARTITION BY game_id, state_ts)
), changes AS (
    SELECT game_id, state_ts, home_score::BIGINT - away_score - lag(home_score::BIGINT - away_score) OVER w AS lead_change
    FROM scores WINDOW w AS (PARTITION BY game_id ORDER BY state_ts)
    QUALIFY home_score <> lag(home_score) OVER w OR away_score <> lag(away_score) OVER w
)
SELECT c.game_id, state_ts, lead_change, arg_max(p, n) FILTER (event_ts < state_ts) AS p_before,
       arg_min(p, n) FILTER (event_ts >= state_ts) AS p_after,
       (epoch_us(min(event_ts) FILTER (event_ts >= state_ts)) - epoch_us(state_ts)) / 1e6 AS reaction_seconds
FROM changes c LEFT JOIN home_moneylines q ON q.game_id = c.game_id AND event_ts < state_ts + INTERVAL 5 MINUTE
GROUP BY c.game_id, state_ts, lead_change
