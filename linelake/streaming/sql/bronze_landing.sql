-- uses: distinct_records
WITH landed AS (
    SELECT * REPLACE (nullif(lower(coalesce(
               decode(list_filter(headers, lambda h: h.key = 'league')[-1].value), league)), '') AS league)
    FROM distinct_records
    WHERE subject = 'internal' AND is_taken AND suffix IN ('nba', 'nfl', 'mlb') AND record_value IS NOT NULL
)
SELECT $update,
       strftime(coalesce(event_ts, record_ts), '%Y-%m-%d') AS dt, strftime(coalesce(event_ts, record_ts), '%H') AS hour
FROM landed
