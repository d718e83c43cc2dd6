-- uses: distinct_records
SELECT * FROM distinct_records WHERE subject = 'vendor' AND is_taken AND reason IS NULL
