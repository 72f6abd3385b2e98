-- uses: file_versions
SELECT
    *,
    count(*) OVER (PARTITION BY object_key, clean_name) > 1 AS collides,
    clean_name IN ('series_id', 'year', 'period', 'value', 'footnote_codes') AS expected
FROM (
    SELECT
        object_key,
        generate_subscripts(names, 1)::INTEGER AS position,
        unnest(split(lines[1], chr(9))) AS raw_name,
        unnest(names) AS clean_name
    FROM file_versions
    WHERE side = 'stored' AND lines[1] <> ''
)
