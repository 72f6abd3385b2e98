-- uses: listed_files
SELECT * EXCLUDE (wanted)
FROM listed_files
WHERE wanted
    AND page_id IN (SELECT last(page_id ORDER BY fetched_at, page_id) FROM listing_pages GROUP BY directory)
