-- uses: distinct_records
WITH repaired AS (
    SELECT $position, suffix, reason, game_id, mistyped,
           CASE WHEN 'event_ts' NOT IN present THEN date_trunc('millisecond', record_ts)
                WHEN regexp_full_match(text_of['event_ts'], '\d+')
                     AND TRY_CAST(text_of['event_ts'] AS BIGINT) <= 253402300799999
                    THEN make_timestamp(text_of['event_ts']::BIGINT * 1000)
                ELSE event_ts END AS event_ts,
           coalesce(regexp_full_match(text_of['prob'], '\d+(\.\d+)?'), false) AS prob_mended
    FROM distinct_records WHERE subject = 'vendor' AND is_taken AND reason IS NOT NULL
), judged AS (
    SELECT *, CASE WHEN reason = 'malformed' THEN reason
                   WHEN len([f FOR f IN mistyped
                             IF NOT (f = 'event_ts' AND event_ts IS NOT NULL OR f = 'prob' AND prob_mended)]) > 0
                       THEN 'mistyped'
                   WHEN game_id IS NULL THEN 'missing_field' END AS new_reason
    FROM repaired
)
SELECT $position, reason AS old_reason, new_reason,
       'raw.events.' || CASE WHEN new_reason IS NULL THEN suffix ELSE 'dlq' END AS out_topic,
       CASE WHEN new_reason IS NULL THEN game_id END AS game_id,
       CASE WHEN new_reason IS NULL THEN event_ts END AS event_ts
FROM judged
