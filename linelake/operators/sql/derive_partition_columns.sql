-- uses: utc_silver
SELECT event_uid, league, event_ts, strftime(event_ts, '%Y-%m-%d') AS dt, strftime(event_ts, '%H') AS hour
FROM utc_silver
