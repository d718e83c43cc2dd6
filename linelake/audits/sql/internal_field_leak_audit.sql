-- uses: valid_prices
WITH RECURSIVE nodes AS (
    SELECT $position, m.key AS name, m.key AS field_path, m.value
    FROM valid_prices, json_each(doc) m
    WHERE m.key NOT IN ('internal_notes', 'debug_fields', 'pii_temp')
    UNION ALL
    SELECT $position, CASE WHEN json_type(n.value) = 'OBJECT' THEN m.key END,
           CASE WHEN json_type(n.value) = 'OBJECT' THEN n.field_path || '.' || m.key ELSE n.field_path END, m.value
    FROM nodes n, json_each(n.value) m
    WHERE json_type(n.value) IN ('OBJECT', 'ARRAY')
)
SELECT $position, field_path, count(*) AS occurrences
FROM nodes WHERE lower(name) IN ('internal_notes', 'debug_fields', 'pii_temp') GROUP BY ALL
