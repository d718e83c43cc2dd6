-- uses: all_records
-- Each record with `doc`, its JSON text if well-formed, the fields that break its subject's rules, and the reason.
WITH decoded AS (
    SELECT *, try(decode(record_value)) AS text FROM all_records
), wellformed AS (
    SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN CASE
               WHEN json_type(text) = 'OBJECT' AND list_unique(json_keys(text)) = len(json_keys(text)) THEN text
           END END AS doc
    FROM decoded
), rules(subject, prefix, strings, numbers, times, required) AS (
    VALUES ('vendor', 'vendor.raw.events.',
            ['event_id', 'event_type', 'league', 'game_id', 'team_id', 'player_id', 'market', 'model_version',
             'supersedes'],
            ['prob'], ['event_ts'], ['game_id', 'event_ts']),
           ('internal', 'odds.updates.internal.',
            ['event_uid', 'league', 'game_id', 'team_id', 'player_id', 'market', 'model_version'],
            ['odds'], ['event_ts', 'ingest_ts'], ['event_uid', 'event_ts', 'league', 'game_id', 'market', 'odds'])
), opened AS (
    SELECT *, list_transform(json_keys(doc), lambda k: {
               'name': k, 'kind': json_type(doc, '/' || k), 'text': json_extract_string(doc, '/' || k)
           }) AS members
    FROM wellformed
), typed AS (
    SELECT *, [m.name FOR m IN members IF m.kind <> 'NULL'] AS present,
           map_from_entries([(m.name, m.text) FOR m IN members IF m.kind = 'VARCHAR']) AS text_of,
           map_from_entries([(m.name, TRY_CAST(m.text AS DOUBLE)) FOR m IN members
                             IF m.kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) AS number_of,
           map_from_entries([(m.name, try(make_timestamp(TRY_CAST(m.text AS BIGINT) * 1000))) FOR m IN members
                             IF m.kind IN ('BIGINT', 'UBIGINT')
                                AND TRY_CAST(m.text AS BIGINT) BETWEEN -62135596800000 AND 253402300799999]) AS time_of
    FROM opened
), judged AS (
    SELECT typed.*, substr(topic, len(prefix) + 1) AS suffix,
           starts_with(topic, prefix) AND suffix NOT IN ('', 'dlq') AS is_taken,
           [f FOR f IN present IF (f IN strings AND text_of[f] IS NULL) OR (f IN numbers AND number_of[f] IS NULL)
                                  OR (f IN times AND time_of[f] IS NULL)] AS mistyped,
           [f FOR f IN required IF f NOT IN present] AS lacking
    FROM typed JOIN rules USING (subject)
)
SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN len(mistyped) > 0 THEN 'mistyped'
               WHEN len(lacking) > 0 THEN 'missing_field' END AS reason
FROM judged
