-- uses: stored_records
SELECT * EXCLUDE (is_newest) FROM stored_records
