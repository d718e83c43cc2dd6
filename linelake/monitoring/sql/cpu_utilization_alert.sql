WITH samples AS (
    SELECT DISTINCT series_id, cluster_name, sample_ts AT TIME ZONE 'UTC' AS ts, sample_value AS v
    FROM metric_samples
    WHERE metric = 'container_cpu_usage_seconds_total' AND container_name = 'odds-compute' AND isfinite(sample_value)
), steps AS (
    SELECT *, lag(v) OVER w AS earlier, (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS length
    FROM samples WINDOW w AS (PARTITION BY series_id ORDER BY ts)
)
SELECT cluster_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(DISTINCT series_id) AS containers,
       sum(CASE WHEN v < earlier THEN v ELSE v - earlier END) / (0.2 * sum(length)) AS utilization,
       round(utilization, 9) > 0.7 AS over_target
FROM steps WHERE length IS NOT NULL GROUP BY 1, 2
