-- uses: utc_silver
WITH known(id_column, id_value) AS (
    SELECT 'game_id', game_id FROM games
    UNION SELECT 'team_id', team_id FROM rosters
    UNION SELECT 'player_id', player_id FROM rosters
), used AS (
    SELECT id_column, id_value, count(*) AS row_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM utc_silver UNPIVOT (id_value FOR id_column IN (game_id, team_id, player_id))
    GROUP BY id_column, id_value
)
SELECT u.*, EXISTS (SELECT 1 FROM known k
                    WHERE k.id_column = u.id_column AND k.id_value = trim(u.id_value, ' ')) AS matches_trimmed
FROM used u ANTI JOIN known USING (id_column, id_value)
