-- uses: distinct_records
WITH versions AS (
    SELECT subject, schema_version, map(list(field_name), list(field_type)) AS declared,
           coalesce(list(field_name) FILTER (is_required), []) AS required
    FROM schema_fields GROUP BY ALL
), tried AS (
    SELECT subject, schema_version, doc,
           len([m FOR m IN members IF m.kind <> 'NULL' AND NOT list_contains(
               CASE WHEN m.kind = 'VARCHAR' THEN ['string'] WHEN m.kind = 'DOUBLE' THEN ['number']
                    WHEN m.kind IN ('BIGINT', 'UBIGINT') THEN ['number', 'integer']
                    WHEN m.kind IN ('BOOLEAN', 'OBJECT') THEN [lower(m.kind)] ELSE [] END,
               declared[m.name])]) > 0 AS clashes,
           NOT list_has_all(present, required) AS lacks, NOT list_has_all(map_keys(declared), present) AS exceeds
    FROM versions LEFT JOIN (SELECT * FROM distinct_records WHERE is_taken AND doc IS NOT NULL) USING (subject)
)
SELECT subject, schema_version, count(doc) AS records, count(doc) FILTER (clashes) AS mistyped,
       count(doc) FILTER (NOT clashes AND lacks) AS missing_required,
       count(doc) FILTER (NOT clashes AND NOT lacks) AS readable,
       count(doc) FILTER (NOT clashes AND NOT lacks AND exceeds) AS with_unknown_fields
FROM tried GROUP BY ALL
