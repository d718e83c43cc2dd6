-- uses: vendor_ingest, enrich_and_publish
SELECT $position,
       CASE WHEN i.reason IS NOT NULL THEN 'invalid' WHEN p.out_topic IS NULL THEN 'not_priced'
            WHEN p.out_topic = 'raw.events.dlq' THEN 'no_league' WHEN p.event_uid IS NULL THEN 'public_rejected'
            ELSE 'published' END AS fate,
       CASE fate WHEN 'published' THEN 'odds.updates.public.' || p.league
                 WHEN 'public_rejected' THEN 'odds.updates.public.dlq'
                 ELSE coalesce(p.out_topic, i.out_topic) END AS last_topic,
       CASE WHEN fate = 'published' THEN p.event_uid END AS event_uid,
       CASE WHEN fate = 'published' THEN p.game_id END AS game_id,
       CASE WHEN fate = 'published' THEN p.odds END AS odds
FROM vendor_ingest i LEFT JOIN enrich_and_publish p USING ($position)
