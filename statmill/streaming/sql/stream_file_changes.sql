-- uses: usable_contents
SELECT
    files.*,
    CASE WHEN etag IS NULL THEN 'added'
         WHEN trim(etag, '"') <> hash THEN 'updated'
         ELSE 'unchanged' END AS action
FROM (
    SELECT
        directory, name, last(hash ORDER BY fetched_at, download_id) AS hash,
        max(fetched_at) AS fetched_at, count(DISTINCT content) AS n_contents
    FROM usable_contents
    GROUP BY directory, name
) AS files
LEFT JOIN store_objects ON object_key = directory || name
