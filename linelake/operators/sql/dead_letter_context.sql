-- uses: checked_records
SELECT $position, CASE WHEN reason IS NOT NULL THEN 'ingest' END AS stage, reason
FROM checked_records WHERE subject = 'vendor'
