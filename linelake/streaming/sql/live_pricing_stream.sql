-- uses: valid_events, utc_games, utc_rosters, utc_states
WITH quotes AS (
    SELECT *, if(record_ts < TIMESTAMP '2025-09-12 12:00:00', TIMESTAMP '2025-09-12 12:00:00', NULL) AS sees_until
    FROM valid_events WHERE event_type = 'quote' AND market IS NOT NULL AND prob > 0 AND prob < 1
), boards AS (
    SELECT $position, max({'at': state_ts, 'id': state_id, 'share_left': share_left}) AS last,
           max({'at': state_ts, 'id': state_id, 'status': status}) FILTER (status NOTNULL) AS with_status,
           max({'at': state_ts, 'id': state_id, 'home': home_score, 'away': away_score})
               FILTER (home_score NOTNULL AND away_score NOTNULL) AS with_score
    FROM quotes JOIN utc_states USING (game_id)
    WHERE state_ts <= event_ts AND (sees_until IS NULL OR state_ts < sees_until) GROUP BY ALL
), enriched AS (
    SELECT q.*, g.venue, r.player_name, last.id AS state_id, with_status.status, with_score,
           0.02::DOUBLE
           + if(with_status.status = 'live', 0.02 * (1 - if(last.share_left BETWEEN 0 AND 1, last.share_left, 0.5)), 0)
           + if(q.player_id NOTNULL AND coalesce(r.player_role, 'injured') = 'injured', 0.03, 0) AS margin,
           prob / (1 - prob) * (0.5 + margin) / (0.5 - margin) AS ratio, ratio / (1 + ratio) AS p
    FROM quotes q LEFT JOIN boards USING ($position)
    LEFT JOIN utc_games g ON g.game_id = q.game_id AND (sees_until IS NULL OR g.start_ts < sees_until)
    LEFT JOIN utc_rosters r ON r.player_id = q.player_id AND r.valid_from <= q.event_ts AND q.event_ts < r.valid_to
        AND (sees_until IS NULL OR r.valid_from < sees_until)
    QUALIFY row_number() OVER (PARTITION BY $position ORDER BY r.valid_from DESC, r.roster_id DESC) = 1
)
SELECT $position,
       coalesce('odds.updates.internal.' || nullif(nullif(lower(league), ''), 'dlq'), 'raw.events.dlq') AS out_topic,
       event_id AS event_uid, event_ts, game_id, venue, player_name, state_id, status, with_score.home AS home_score,
       with_score.away AS away_score, if(p >= 0.5, -100 * p / nullif(1 - p, 0), 100 * (1 - p) / p) AS odds
FROM enriched
