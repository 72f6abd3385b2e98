-- uses: file_lines, file_versions
SELECT
    object_key,
    count(*) AS n_rows,
    round(sum(value) FILTER (NOT isnan(value)), 6) AS value_sum,
    reloaded
FROM file_lines
JOIN (
    SELECT side, object_key, file_versions.content IS DISTINCT FROM store_objects.content AS reloaded
    FROM file_versions LEFT JOIN store_objects USING (object_key)
    WHERE side <> 'synced'
    QUALIFY 1 = row_number() OVER (PARTITION BY object_key ORDER BY side = 'stored')
) USING (side, object_key)
GROUP BY object_key, reloaded
