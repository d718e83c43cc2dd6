-- uses: distinct_records
SELECT * FROM distinct_records WHERE subject = 'internal' AND is_taken AND reason IS NULL
