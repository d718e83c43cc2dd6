-- uses: checked_records
SELECT $position, 'odds.updates.internal.' || nullif(lower(text_of['league']), '') AS out_topic,
       coalesce(reason, CASE WHEN out_topic IS NULL THEN 'no_league' END) AS reason
FROM checked_records WHERE subject = 'vendor'
