-- uses: checked_records
SELECT $position, reason FROM checked_records WHERE subject = 'internal'
