WITH results AS (
    SELECT game_id, home_score::BIGINT - away_score AS lead, home_score::BIGINT + away_score AS total FROM game_states
    WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY state_ts DESC, state_id DESC) = 1
), edges AS (
    SELECT s.*, CASE WHEN team_id = home_team_id THEN lead WHEN team_id = away_team_id THEN -lead END AS margin,
           TRY_CAST(regexp_extract(market, '_([0-9]+)_5\z', 1) AS DOUBLE) + 0.5 AS line,
           CASE WHEN player_id IS NOT NULL THEN NULL
                WHEN market = 'moneyline' THEN margin
                WHEN regexp_full_match(market, 'spread_minus_[0-9]+_5') THEN margin - line
                WHEN regexp_full_match(market, 'spread_plus_[0-9]+_5') THEN margin + line
                WHEN regexp_full_match(market, 'total_over_[0-9]+_5') THEN total - line
                WHEN regexp_full_match(market, 'total_under_[0-9]+_5') THEN line - total END AS edge
    FROM silver_odds s LEFT JOIN games USING (game_id) LEFT JOIN results USING (game_id)
    WHERE s.game_id IS NOT NULL AND market IS NOT NULL AND isfinite(odds) AND abs(odds) >= 100
)
SELECT event_uid, league, dt, game_id, team_id, market, model_version, odds,
       CASE WHEN edge > 0 THEN 'won' WHEN edge < 0 THEN 'lost' WHEN edge = 0 THEN 'push' ELSE 'unsettled' END AS outcome,
       CASE outcome WHEN 'won' THEN if(odds > 0, 1 + odds / 100, 1 - 100 / odds) WHEN 'lost' THEN 0 WHEN 'push' THEN 1
       END AS payout
FROM edges
