-- uses: sync_mirror, wanted_files
SELECT
    directory,
    page_id,
    coalesce(list(name ORDER BY name) FILTER (action = 'added'), []) AS added,
    coalesce(list(name ORDER BY name) FILTER (action = 'updated'), []) AS updated,
    coalesce(list(name ORDER BY name) FILTER (action = 'deleted'), []) AS deleted,
    count(*) FILTER (action = 'unchanged') AS n_unchanged,
    count(*) FILTER (action = 'skipped') AS n_skipped
FROM sync_mirror
JOIN (SELECT DISTINCT directory, page_id FROM wanted_files) USING (directory)
GROUP BY directory, page_id
