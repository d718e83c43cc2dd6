-- uses: checked_records
SELECT $position, CASE WHEN reason IS NULL THEN text_of['game_id'] END AS out_key
FROM checked_records WHERE subject = 'vendor'
