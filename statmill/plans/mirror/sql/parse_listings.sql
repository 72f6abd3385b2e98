-- uses: listed_files
SELECT * EXCLUDE (fetched_at) FROM listed_files
