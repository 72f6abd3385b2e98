-- uses: stored_records
SELECT object_key, indicator, country_code, last_modified, is_newest, year, max(value) AS value
FROM stored_records
WHERE year IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
