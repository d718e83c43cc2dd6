-- uses: utc_silver
SELECT league, date_trunc('hour', event_ts) AS hour_start, count(*) AS updates, quantile_cont(latency, 0.5) AS p50_ms,
       quantile_cont(latency, 0.99) AS p99_ms, max(latency) AS max_ms, round(p99_ms, 6) < 5000 AS meets_target
FROM (SELECT *, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000 AS latency FROM utc_silver)
WHERE latency IS NOT NULL GROUP BY 1, 2
