-- uses: usable_bronze
WITH newest AS (
    SELECT league, date_diff('hour', date_trunc('hour', event_ts), folder_ts) AS hours_late
    FROM usable_bronze QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY $newest_first, folder_ts) = 1
)
SELECT league, hours_late, count(*) AS updates,
       sum(count(*)) OVER (PARTITION BY league ORDER BY hours_late)
           / sum(count(*)) OVER (PARTITION BY league) AS covered_share
FROM newest GROUP BY league, hours_late
