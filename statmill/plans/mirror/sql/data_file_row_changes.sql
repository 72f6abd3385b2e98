-- uses: file_figures, file_versions
SELECT
    object_key, series_id, year, period,
    CASE WHEN earlier.side IS NULL THEN 'inserted'
         WHEN later.side IS NULL THEN 'removed'
         ELSE 'revised' END AS change,
    earlier.value AS old_value,
    later.value AS new_value
FROM (SELECT * FROM file_figures WHERE side = 'stored') AS earlier
FULL JOIN (SELECT * FROM file_figures WHERE side = 'downloaded') AS later
    USING (object_key, series_id, year, period)
WHERE (earlier.side IS NULL OR later.side IS NULL OR earlier.value IS DISTINCT FROM later.value)
    AND object_key IN (
        SELECT object_key FROM file_versions WHERE side <> 'synced' AND NOT rejected
        GROUP BY object_key HAVING count(*) = 2)
