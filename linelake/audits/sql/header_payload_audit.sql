-- uses: valid_prices
WITH checks AS (
    SELECT topic, record_key, headers, text_of,
           unnest(['key', 'league', 'game_id', 'player_id', 'model_version']) AS check_name
    FROM valid_prices
), compared AS (
    SELECT topic, check_name, encode(text_of[CASE WHEN check_name = 'key' THEN 'game_id' ELSE check_name END]) AS own,
           CASE WHEN check_name = 'key' THEN [record_key]
                ELSE [h.value FOR h IN headers IF h.key = check_name] END AS carried
    FROM checks
)
SELECT topic, check_name, count(*) FILTER (carried[-1] IS NOT DISTINCT FROM own) AS agree,
       count(*) FILTER (carried[-1] IS NULL AND own IS NOT NULL) AS missing, count(*) - agree - missing AS differ,
       count(*) FILTER (len(carried) > 1) AS repeated
FROM compared GROUP BY topic, check_name
