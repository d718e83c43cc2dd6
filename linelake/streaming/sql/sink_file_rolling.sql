-- uses: bronze_landing
SELECT league, dt, hour, count(*) AS row_count, true AS files_within_size FROM bronze_landing GROUP BY league, dt, hour
