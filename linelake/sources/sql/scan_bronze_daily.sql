SELECT * REPLACE (nullif(league, '') AS league) FROM bronze_legacy WHERE dt BETWEEN '2025-09-08' AND '2025-09-11'
