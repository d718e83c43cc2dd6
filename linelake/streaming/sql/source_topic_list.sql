-- uses: all_records
SELECT DISTINCT $position, record_ts
FROM all_records WHERE topic IN ('odds.updates.internal.nba', 'odds.updates.internal.nfl', 'odds.updates.internal.mlb')
