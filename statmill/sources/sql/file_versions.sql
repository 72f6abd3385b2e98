-- uses: usable_contents, synced_objects
-- Each data file as it is stored, as it was last downloaded, and as a sync leaves it.
SELECT
    *,
    NOT list_has_all(names, ['series_id', 'year', 'period', 'value'])
        OR list_unique(names) < len(names) AS rejected
FROM (
    SELECT
        *,
        [trim(regexp_replace(field, '[\s\pZ]+', ' ', 'g')) FOR field IN split(lines[1], chr(9))] AS names
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(decode(content), '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM (
            SELECT 'stored' AS side, object_key, content FROM store_objects
            UNION ALL
            SELECT 'downloaded', object_key, last(content ORDER BY fetched_at, download_id)
            FROM usable_contents
            GROUP BY object_key
            UNION ALL
            SELECT 'synced', object_key, content FROM synced_objects
        )
        WHERE object_key LIKE '%.Current' OR object_key LIKE '%.AllData'
    )
)
