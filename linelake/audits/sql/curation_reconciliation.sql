-- uses: typed_bronze
WITH scanned AS (
    SELECT * REPLACE (nullif(lower(league), '') AS league, lower(market) AS market),
           CASE WHEN event_uid IS NULL THEN 'no_uid' WHEN event_ts IS NULL THEN 'bad_time'
                WHEN odds IS NULL THEN 'bad_odds' END AS rejection
    FROM typed_bronze WHERE folder_ts >= '2025-09-08 12:00:00' AND folder_ts < '2025-09-11 12:00:00'
), classed AS (
    SELECT dt, hour, CASE
               WHEN rejection IS NOT NULL THEN rejection
               WHEN row_number() OVER (PARTITION BY rejection, event_uid ORDER BY $newest_first, folder_ts) > 1
                   THEN 'superseded'
               WHEN event_ts >= '2025-09-08 12:00:00' AND event_ts < '2025-09-11 12:00:00' THEN 'kept'
               ELSE 'outside_window'
           END AS class
    FROM scanned
)
SELECT dt, hour, count(*) AS bronze_rows, count(*) FILTER (class = 'no_uid') AS no_uid,
       count(*) FILTER (class = 'bad_time') AS bad_time, count(*) FILTER (class = 'bad_odds') AS bad_odds,
       count(*) FILTER (class = 'superseded') AS superseded,
       count(*) FILTER (class = 'outside_window') AS outside_window, count(*) FILTER (class = 'kept') AS kept
FROM classed GROUP BY ALL
