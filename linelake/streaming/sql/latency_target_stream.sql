-- uses: valid_prices
WITH windowed AS (
    SELECT topic, epoch_ms(record_ts) - epoch_ms(event_ts) AS latency,
           date_trunc('minute', record_ts) - to_minutes(unnest(range(5))) AS window_start
    FROM valid_prices
)
SELECT topic, window_start, count(*) AS records, count(*) FILTER (latency >= 5000) AS slow,
       max(latency) AS max_latency_ms, 100 * slow > records AS breached
FROM windowed GROUP BY topic, window_start
