-- uses: usable_bronze, usable_legacy
SELECT *, count(DISTINCT generation) OVER (PARTITION BY event_uid) = 2 AS in_both
FROM (SELECT $update, 'current' AS generation FROM usable_bronze
      UNION ALL
      SELECT $update, 'legacy' FROM usable_legacy)
QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY $newest_first, generation) = 1
