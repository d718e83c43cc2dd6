-- uses: valid_events, valid_prices
SELECT $position, event_id, game_id, record_ts AS sent_ts
FROM valid_events e
WHERE event_type = 'quote' AND event_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM valid_prices p
                  WHERE p.event_id = e.event_id AND p.record_ts >= e.record_ts
                    AND p.record_ts < e.record_ts + INTERVAL 5 SECOND)
