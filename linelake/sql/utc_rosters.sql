SELECT * REPLACE (valid_from AT TIME ZONE 'UTC' AS valid_from,
                  coalesce(valid_to AT TIME ZONE 'UTC', 'infinity') AS valid_to)
FROM rosters
