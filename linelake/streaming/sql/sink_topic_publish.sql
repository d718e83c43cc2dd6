-- uses: all_records
SELECT DISTINCT $position, hex(record_key) AS key_hex, sha256(record_value) AS value_sha256,
       coalesce(array_to_string([h.key FOR h IN headers], ','), '') AS header_names
FROM all_records
