-- uses: storable_bronze, stored_silver
SELECT * FROM (SELECT $update, dt FROM storable_bronze UNION ALL SELECT * FROM stored_silver)
QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY $newest_first) = 1
