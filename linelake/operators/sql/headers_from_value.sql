-- uses: checked_records
WITH headed AS (
    SELECT *, list_transform(['league', 'game_id', 'event_id', 'model_version'], lambda name: coalesce(
               CASE WHEN reason IS NULL THEN text_of[name] END,
               decode(list_filter(headers, lambda h: h.key = name)[-1].value))) AS texts
    FROM checked_records WHERE subject = 'vendor'
)
SELECT $position, texts[1] AS header_league, texts[2] AS header_game_id,
       texts[3] AS header_event_id, texts[4] AS header_model_version
FROM headed
