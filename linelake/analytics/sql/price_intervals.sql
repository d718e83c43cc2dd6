-- uses: numbered_quotes
WITH marked AS (
    SELECT *, odds IS DISTINCT FROM lag(odds) OVER (PARTITION BY series_no ORDER BY n) AS opens FROM numbered_quotes
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY series_no ORDER BY n) AS run_no FROM marked
)
SELECT $series, run_no, odds, min(event_ts) AS valid_from,
       lead(min(event_ts)) OVER (PARTITION BY $series ORDER BY run_no) AS valid_to, count(*) AS quotes
FROM runs GROUP BY $series, run_no, odds
