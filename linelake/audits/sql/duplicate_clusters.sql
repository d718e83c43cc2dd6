-- uses: usable_bronze
WITH RECURSIVE contents AS (
    SELECT DISTINCT event_uid, dense_rank() OVER (ORDER BY $series, model_version, event_ts, odds) AS content
    FROM usable_bronze WHERE event_uid <> '' AND game_id IS NOT NULL AND market IS NOT NULL
), links AS (
    SELECT DISTINCT x.event_uid AS a, y.event_uid AS b
    FROM contents x JOIN contents y ON x.content = y.content AND x.event_uid <> y.event_uid
), reach AS (
    SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS event_uid, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a
