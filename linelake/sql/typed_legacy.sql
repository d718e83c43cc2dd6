-- Every row of the older Bronze in the columns of an update.
WITH scaled AS (
    SELECT *, list_transform([event_ts::HUGEINT, ingest_ts::HUGEINT],
                             lambda t: t * CASE WHEN abs(t) >= 100000000000 THEN 1000 ELSE 1000000 END) AS micros
    FROM bronze_legacy
), timed AS (
    SELECT *, list_transform(micros, lambda m: CASE
               WHEN m >= epoch_us(TIMESTAMP '0001-01-01') AND m < epoch_us(TIMESTAMP '10000-01-01')
                   THEN make_timestamp(m::BIGINT)
           END) AS times
    FROM scaled
)
SELECT event_uid, times[1] AS event_ts, times[2] AS ingest_ts, league, game_id, NULL::VARCHAR AS team_id,
       NULL::VARCHAR AS player_id, market, odds::DOUBLE AS odds, NULL::VARCHAR AS model_version,
       NULL::VARCHAR AS source_topic, NULL::INTEGER AS source_partition, NULL::BIGINT AS source_offset, dt
FROM timed
