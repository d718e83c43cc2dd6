-- uses: valid_events
WITH RECURSIVE parents AS (
    SELECT event_id, min(supersedes) AS parent FROM valid_events WHERE event_id IS NOT NULL GROUP BY event_id
), walk AS (
    SELECT event_id, parent AS reached, [event_id] AS passed FROM parents WHERE parent IS NOT NULL
    UNION ALL
    SELECT w.event_id, p.parent, list_append(w.passed, w.reached)
    FROM walk w JOIN parents p ON p.event_id = w.reached
    WHERE p.parent IS NOT NULL AND NOT list_contains(w.passed, w.reached)
)
SELECT w.event_id,
       CASE WHEN p.parent IS NOT NULL THEN 'cycle' WHEN p.event_id IS NULL THEN 'dangling'
            ELSE 'resolved' END AS outcome,
       CASE WHEN p.parent IS NULL THEN w.reached END AS root_id,
       CASE WHEN p.parent IS NULL THEN len(w.passed) END AS depth
FROM walk w LEFT JOIN parents p ON p.event_id = w.reached
QUALIFY row_number() OVER (PARTITION BY w.event_id ORDER BY len(w.passed) DESC) = 1
