-- uses: stored_silver
SELECT * FROM stored_silver
