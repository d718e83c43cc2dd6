-- uses: storable_bronze
WITH runs AS (
    SELECT $update, dt FROM storable_bronze
    QUALIFY row_number() OVER (PARTITION BY folder_ts, event_uid ORDER BY $newest_first) = 1
        AND date_trunc('hour', event_ts) = folder_ts
)
SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY event_uid, league, dt ORDER BY $newest_first) = 1
