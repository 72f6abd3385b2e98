-- uses: wanted_files, payloads
SELECT
    directory, name, download_id, hash,
    CASE WHEN hash IS NULL THEN 'skipped'
         WHEN object_key IS NULL THEN 'added'
         WHEN trim(etag, '"') <> hash THEN 'updated'
         ELSE 'unchanged' END AS action
FROM wanted_files
LEFT JOIN payloads USING (page_id, name)
LEFT JOIN store_objects ON object_key = directory || name
