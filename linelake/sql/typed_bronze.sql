-- Every Bronze row with its values converted, null where they don't convert.
WITH parsed AS (
    SELECT *, trim(odds, ' ') AS price,
           list_transform([trim(event_ts, ' '), trim(ingest_ts, ' ')], lambda t: CASE
               WHEN regexp_full_match(t, '[+-]?\d{1,20}')
                   THEN t::HUGEINT * CASE WHEN abs(t::HUGEINT) >= 100000000000 THEN 1000 ELSE 1000000 END
               WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                   THEN epoch_us(TRY_CAST(t AS TIMESTAMPTZ))
               WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
                   THEN epoch_us(TRY_CAST(t AS TIMESTAMP))
           END) AS micros
    FROM bronze_odds
), timed AS (
    SELECT *, list_transform(micros, lambda m: CASE
               WHEN m >= epoch_us(TIMESTAMP '0001-01-01') AND m < epoch_us(TIMESTAMP '10000-01-01')
                   THEN make_timestamp(m::BIGINT)
           END) AS times
    FROM parsed
)
SELECT event_uid, times[1] AS event_ts, times[2] AS ingest_ts, league, game_id, team_id, player_id, market,
       CASE WHEN regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity')
            THEN TRY_CAST(price AS DOUBLE) END AS odds,
       model_version, source_topic, TRY_CAST(source_partition AS INTEGER) AS source_partition, source_offset,
       dt, hour, timed.event_ts AS raw_ts, (dt || ' ' || hour || ':00:00')::TIMESTAMP AS folder_ts
FROM timed
