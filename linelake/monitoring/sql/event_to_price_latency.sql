-- uses: valid_events, valid_prices
WITH timed AS (
    SELECT sent_ts, (epoch_us(priced_ts) - epoch_us(sent_ts)) / 1000 AS latency
    FROM (SELECT event_id, min(record_ts) AS sent_ts FROM valid_events
          WHERE event_type = 'quote' AND event_id IS NOT NULL GROUP BY event_id)
    LEFT JOIN (SELECT event_id, min(record_ts) AS priced_ts FROM valid_prices GROUP BY event_id) USING (event_id)
)
SELECT date_trunc('hour', sent_ts) AS hour_start, count(*) AS events, count(latency) AS priced,
       count(*) FILTER (latency < 5000) AS on_time, quantile_cont(latency, 0.99) AS p99_ms, max(latency) AS max_ms
FROM timed GROUP BY 1
