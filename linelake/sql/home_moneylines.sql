-- uses: numbered_quotes, utc_games
SELECT q.*, g.league AS game_league, g.start_ts, g.home_won
FROM numbered_quotes q JOIN utc_games g ON g.game_id = q.game_id AND g.home_team_id = q.team_id
WHERE q.market = 'moneyline' AND q.player_id IS NULL
