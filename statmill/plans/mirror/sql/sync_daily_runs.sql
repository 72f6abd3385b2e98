-- uses: listed_files, payloads, manifest_entries
-- Steps every file through its directory's runs, one run at a time.
WITH RECURSIVE
offered AS MATERIALIZED (
    SELECT page_id, directory, fetched_at, name, hash
    FROM listed_files LEFT JOIN payloads USING (page_id, name)
    WHERE wanted
),
runs AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY directory ORDER BY fetched_at, page_id) AS run_no
    FROM (SELECT DISTINCT directory, page_id, fetched_at FROM offered)
),
states AS (
    SELECT
        directory, name, 0::BIGINT AS run_no, bool_or(tracked) AS tracked,
        max(trim(etag, '"')) AS etag, NULL::VARCHAR AS action
    FROM (
        SELECT directory, name, true AS tracked FROM manifest_entries
        UNION ALL
        SELECT directory, name, false FROM offered
    )
    LEFT JOIN store_objects ON object_key = directory || name
    GROUP BY directory, name
    UNION ALL
    SELECT
        s.directory, s.name, r.run_no,
        o.hash IS NOT NULL OR (s.tracked AND o.name IS NOT NULL),
        CASE WHEN o.name IS NULL AND s.tracked THEN NULL ELSE coalesce(o.hash, s.etag) END,
        CASE WHEN o.name IS NULL AND s.tracked THEN 'deleted'
             WHEN o.hash IS NOT NULL AND s.etag IS NULL THEN 'added'
             WHEN o.hash <> s.etag THEN 'updated' END
    FROM states AS s
    JOIN runs AS r ON r.directory = s.directory AND r.run_no = s.run_no + 1
    LEFT JOIN offered AS o ON o.page_id = r.page_id AND o.name = s.name
)
SELECT page_id, directory, fetched_at, name, action, etag AS hash
FROM states JOIN runs USING (directory, run_no)
WHERE action IS NOT NULL
