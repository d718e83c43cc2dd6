SELECT * REPLACE (nullif(league, '') AS league)
FROM bronze_odds WHERE dt || ' ' || hour BETWEEN '2025-09-08 12' AND '2025-09-11 11'
