-- uses: distinct_records
WITH RECURSIVE versions AS (
    SELECT subject, schema_version, map(list(field_name), list(field_type)) AS declared,
           coalesce(list(field_name) FILTER (is_required), []) AS required,
           row_number() OVER (PARTITION BY subject ORDER BY schema_version) AS place
    FROM schema_fields GROUP BY subject, schema_version
), accepted AS (
    SELECT subject, place, schema_version FROM versions WHERE place = 1
    UNION ALL
    SELECT a.subject, new.place,
           if(list_has_all(old.required, new.required) AND len([
               f FOR f IN map_keys(new.declared)
               IF old.declared[f] <> new.declared[f] AND (old.declared[f], new.declared[f]) <> ('integer', 'number')
           ]) = 0, new.schema_version, a.schema_version)
    FROM accepted a JOIN versions old USING (subject, schema_version)
    JOIN versions new ON new.subject = a.subject AND new.place = a.place + 1
), in_force AS (
    FROM versions SEMI JOIN (SELECT subject, max(schema_version) AS schema_version FROM accepted GROUP BY subject)
    USING (subject, schema_version)
), tried AS (
    SELECT subject, $position, schema_version, suffix, doc,
           [m.name FOR m IN members IF m.kind <> 'NULL' AND NOT list_contains(
               CASE WHEN m.kind = 'VARCHAR' THEN ['string'] WHEN m.kind = 'DOUBLE' THEN ['number']
                    WHEN m.kind IN ('BIGINT', 'UBIGINT') THEN ['number', 'integer']
                    WHEN m.kind IN ('BOOLEAN', 'OBJECT') THEN [lower(m.kind)] ELSE [] END,
               declared[m.name])] AS clashing,
           [f FOR f IN required IF f NOT IN present] AS absent
    FROM distinct_records LEFT JOIN in_force USING (subject) WHERE is_taken
)
SELECT subject, $position, schema_version,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN len(clashing) > 0 THEN 'mistyped'
            WHEN len(absent) > 0 THEN 'missing_field' END AS reason,
       array_to_string(list_sort(CASE reason WHEN 'mistyped' THEN clashing WHEN 'missing_field' THEN absent END), ',')
           AS bad_fields,
       if(subject = 'vendor', 'raw.events.', 'odds.updates.public.') || if(reason IS NULL, suffix, 'dlq') AS out_topic
FROM tried
