-- uses: normalize_bronze
SELECT * FROM normalize_bronze
QUALIFY row_number() OVER (PARTITION BY game_id, event_uid, model_version ORDER BY $newest_first) = 1
