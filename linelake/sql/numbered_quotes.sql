-- uses: utc_silver
-- The quotes, with their implied probability and `n`, their place in their series.
SELECT *, CASE WHEN odds > 0 THEN 100 / (odds + 100) ELSE odds / (odds - 100) END AS p,
       dense_rank() OVER (ORDER BY $series) AS series_no,
       row_number() OVER (PARTITION BY $series ORDER BY event_ts, ingest_ts NULLS FIRST,
                          source_offset NULLS FIRST, event_uid, league NULLS FIRST, dt) AS n
FROM utc_silver
WHERE game_id IS NOT NULL AND market IS NOT NULL AND isfinite(odds) AND abs(odds) >= 100
