-- uses: normalize_bronze
SELECT * FROM normalize_bronze QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY $newest_first) = 1
