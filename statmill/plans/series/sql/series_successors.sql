WITH RECURSIVE trails AS (
    SELECT series_id AS start_id, replaced_by AS reached, [series_id] AS visited
    FROM series_catalog
    WHERE replaced_by IS NOT NULL
    UNION ALL
    SELECT start_id, replaced_by, list_append(visited, reached)
    FROM trails JOIN series_catalog ON series_id = reached
    WHERE replaced_by IS NOT NULL AND NOT list_contains(visited, reached)
)
SELECT
    start_id AS series_id,
    CASE WHEN list_contains(visited, reached) THEN 'loop'
         WHEN reached IN (SELECT series_id FROM series_catalog) THEN 'resolved'
         ELSE 'unknown' END AS status,
    CASE WHEN NOT list_contains(visited, reached) THEN reached END AS final_id,
    CASE WHEN NOT list_contains(visited, reached) THEN len(visited)::INTEGER END AS hops
FROM trails
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY start_id)
