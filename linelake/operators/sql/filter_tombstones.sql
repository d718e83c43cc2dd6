-- uses: all_records
SELECT $position, octet_length(record_value)::INTEGER AS value_bytes FROM all_records WHERE record_value IS NOT NULL
