-- uses: typed_bronze
SELECT * REPLACE (lower(league) AS league, lower(market) AS market)
FROM typed_bronze
WHERE event_uid IS NOT NULL AND event_ts IS NOT NULL AND odds IS NOT NULL
