-- uses: checked_records
SELECT $position,
       array_to_string(list_sort([m.name FOR m IN members
                                  IF m.name NOT IN ('internal_notes', 'debug_fields', 'pii_temp')]), ',') AS field_names
FROM checked_records WHERE subject = 'internal'
