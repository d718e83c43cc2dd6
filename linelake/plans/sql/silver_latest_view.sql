-- uses: utc_silver
SELECT *, count(*) OVER (PARTITION BY event_uid) AS stored_versions
FROM utc_silver
QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY $newest_first, dt DESC) = 1
