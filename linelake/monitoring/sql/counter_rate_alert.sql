WITH samples AS (
    SELECT DISTINCT series_id, sample_ts AT TIME ZONE 'UTC' AS ts, sample_value AS v
    FROM metric_samples
    WHERE metric = 'container_memory_failcnt' AND job = 'kubernetes-nodes'
      AND container_name NOT IN ('', 'prometheus') AND isfinite(sample_value)
), steps AS (
    SELECT *, lag(v, 1, v) OVER (PARTITION BY series_id ORDER BY ts) AS earlier FROM samples
)
SELECT series_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       sum(CASE WHEN v < earlier THEN v ELSE v - earlier END) AS increase, increase / 300 AS rate,
       increase > 0 AS firing
FROM steps GROUP BY 1, 2
