-- uses: valid_events
WITH marked AS (
    SELECT game_id, event_ts, event_type,
           event_ts > lag(event_ts) OVER (PARTITION BY game_id ORDER BY event_ts) + INTERVAL 10 MINUTE AS opens
    FROM valid_events
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY game_id ORDER BY event_ts) AS session_no FROM marked
)
SELECT game_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS records,
       count(*) FILTER (event_type = 'quote') AS quotes
FROM numbered GROUP BY game_id, session_no
