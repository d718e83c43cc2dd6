-- uses: valid_events, utc_rosters, utc_states
WITH last_writes AS (
    SELECT * FROM utc_states QUALIFY state_id = max(state_id) OVER (PARTITION BY game_id, state_ts)
)
SELECT $position,
       coalesce('odds.updates.internal.' || nullif(nullif(lower(e.league), ''), 'dlq'), 'raw.events.dlq') AS out_topic,
       e.event_id AS event_uid, e.event_ts, lower(e.league) AS league, e.game_id, e.team_id, e.player_id, e.market,
       e.model_version, CASE WHEN prob >= 0.5 THEN -100 * prob / (1 - prob) ELSE 100 * (1 - prob) / prob END AS odds,
       g.venue, r.player_name, w.home_score, w.away_score
FROM valid_events e
ASOF LEFT JOIN last_writes w ON w.game_id = e.game_id AND e.event_ts >= w.state_ts
LEFT JOIN games g ON g.game_id = e.game_id
LEFT JOIN utc_rosters r ON r.player_id = e.player_id AND r.valid_from <= e.event_ts AND e.event_ts < r.valid_to
WHERE event_type = 'quote' AND market IS NOT NULL AND prob > 0 AND prob < 1
QUALIFY row_number() OVER (PARTITION BY $position ORDER BY r.valid_from DESC, r.roster_id DESC) = 1
