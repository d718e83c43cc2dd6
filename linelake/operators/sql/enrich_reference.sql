-- uses: utc_silver, utc_games, utc_rosters
SELECT s.event_uid, s.league, s.dt, s.event_ts, s.game_id, s.player_id, g.venue, g.start_ts, g.home_team_id,
       g.away_team_id, r.player_name, r.player_role, r.team_id AS roster_team_id
FROM utc_silver s
LEFT JOIN utc_games g ON g.game_id = s.game_id
LEFT JOIN utc_rosters r ON r.player_id = s.player_id AND r.valid_from <= s.event_ts AND s.event_ts < r.valid_to
QUALIFY row_number() OVER (PARTITION BY s.event_uid, s.league, s.dt ORDER BY r.valid_from DESC, r.roster_id DESC) = 1
