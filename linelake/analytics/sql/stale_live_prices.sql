-- uses: numbered_quotes, utc_states
WITH spans AS (
    SELECT game_id, min(state_ts) FILTER (status = 'live') AS began, min(state_ts) FILTER (status = 'final') AS ended
    FROM utc_states WHERE game_id IN (SELECT game_id FROM numbered_quotes)
    GROUP BY game_id HAVING began < ended AND ended <= (SELECT max(event_ts) FROM utc_silver)
), marks AS (
    SELECT game_id, unnest([began, ended]) AS ts FROM spans
    UNION
    SELECT game_id, event_ts FROM numbered_quotes JOIN spans USING (game_id) WHERE event_ts BETWEEN began AND ended
)
SELECT game_id, lag(ts) OVER (PARTITION BY game_id ORDER BY ts) AS gap_start, ts AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM marks QUALIFY gap_seconds > 300
