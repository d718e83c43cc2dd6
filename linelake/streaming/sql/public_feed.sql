-- uses: distinct_records
SELECT $position, 'odds.updates.public.' || CASE WHEN reason IS NULL THEN suffix ELSE 'dlq' END AS out_topic, reason,
       CASE WHEN reason IS NULL THEN event_uid END AS event_uid, CASE WHEN reason IS NULL THEN odds END AS odds,
       CASE WHEN reason IS NULL THEN array_to_string(list_sort(
           [m.name FOR m IN members IF m.name NOT IN ('internal_notes', 'debug_fields', 'pii_temp')]), ',')
       END AS field_names
FROM distinct_records WHERE subject = 'internal' AND is_taken
