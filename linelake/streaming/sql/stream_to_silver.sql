-- uses: bronze_landing
WITH scanned AS (
    SELECT * EXCLUDE (hour) REPLACE (lower(market) AS market)
    FROM bronze_landing
    WHERE dt || ' ' || hour BETWEEN '2025-09-11 12' AND '2025-09-13 11'
      AND event_uid IS NOT NULL AND event_ts IS NOT NULL AND odds IS NOT NULL
)
SELECT * FROM scanned QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY $newest_first) = 1
