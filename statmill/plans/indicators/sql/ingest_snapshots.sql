-- uses: ingested_records
SELECT object_key, year, value, country FROM ingested_records
