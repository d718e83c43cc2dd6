-- Both topic tables, repeated reads included.
SELECT * REPLACE (record_ts AT TIME ZONE 'UTC' AS record_ts)
FROM (SELECT 'vendor' AS subject, * FROM vendor_records UNION ALL SELECT 'internal', * FROM internal_records)
