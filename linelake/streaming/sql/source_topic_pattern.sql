-- uses: all_records
SELECT DISTINCT $position, record_ts
FROM all_records WHERE topic LIKE 'vendor.raw.events._%' AND topic <> 'vendor.raw.events.dlq'
