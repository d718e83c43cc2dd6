-- uses: checked_records
SELECT $position, CASE WHEN reason IS NULL THEN topic ELSE 'raw.events.dlq' END AS out_topic
FROM checked_records WHERE subject = 'vendor'
