-- uses: home_moneylines
WITH closes AS (
    SELECT game_league, model_version, p, home_won::INTEGER AS y
    FROM home_moneylines WHERE event_ts < start_ts AND home_won IS NOT NULL
    QUALIFY n = max(n) OVER (PARTITION BY game_id, model_version)
)
SELECT game_league AS league, model_version, count(*) AS games, avg(p) AS mean_p, avg(y) AS win_rate,
       avg((p - y) * (p - y)) AS brier, avg(-ln(CASE WHEN y = 1 THEN p ELSE 1 - p END)) AS log_loss,
       avg(y / p) AS payout
FROM closes GROUP BY ALL
