-- uses: normalize_bronze
WITH trimmed AS (
    SELECT event_uid AS spelling,
           * REPLACE (trim(event_uid, ' ') AS event_uid, trim(game_id, ' ') AS game_id,
                      trim(team_id, ' ') AS team_id, trim(player_id, ' ') AS player_id)
    FROM normalize_bronze
)
SELECT $update, count(DISTINCT spelling) OVER (PARTITION BY event_uid) AS spellings
FROM trimmed
QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY $newest_first) = 1
