-- uses: listed_files
SELECT
    directory,
    first(page_id ORDER BY fetched_at, page_id) AS first_page_id,
    min(fetched_at) AS started_at,
    count(*) AS n_pages,
    count(*) FILTER (http_status = 403) AS n_forbidden,
    last(next_at ORDER BY fetched_at, page_id) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (good) OVER in_order AS stretch, lead(fetched_at) OVER in_order AS next_at
    FROM (SELECT *, page_id IN (SELECT page_id FROM listed_files WHERE wanted) AS good FROM listing_pages)
    WINDOW in_order AS (PARTITION BY directory ORDER BY fetched_at, page_id)
)
WHERE NOT good
GROUP BY directory, stretch
