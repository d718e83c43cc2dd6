-- uses: numbered_quotes
WITH closes AS (
    SELECT series_no, split_part(market, '_', 1) AS family, time_bucket(INTERVAL 5 MINUTE, event_ts) AS slot,
           model_version, arg_max(p, n) AS p
    FROM numbered_quotes GROUP BY ALL
)
SELECT a.family, a.model_version AS version_a, b.model_version AS version_b, count(*) AS pairs,
       avg(abs(a.p - b.p)) AS mean_gap, max(abs(a.p - b.p)) AS max_gap
FROM closes a JOIN closes b ON a.series_no = b.series_no AND a.slot = b.slot AND a.model_version < b.model_version
GROUP BY ALL
