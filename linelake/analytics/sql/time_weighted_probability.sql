-- uses: numbered_quotes
SELECT $series, count(*) AS quotes, coalesce(sum(stood), 0) / 1e6 AS span_seconds, avg(p) AS mean_p,
       sum(p * stood) / nullif(sum(stood), 0) AS weighted_p
FROM (SELECT *, epoch_us(lead(event_ts) OVER (PARTITION BY series_no ORDER BY n)) - epoch_us(event_ts) AS stood
      FROM numbered_quotes)
GROUP BY $series
