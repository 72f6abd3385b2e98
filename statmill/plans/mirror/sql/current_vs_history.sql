-- uses: file_figures
WITH figures AS (
    SELECT
        regexp_replace(object_key, '[^/]*$', '') AS directory, object_key LIKE '%.Current' AS is_current,
        series_id, year, period, max(value) AS value
    FROM file_figures
    WHERE side = 'stored'
    GROUP BY ALL
),
pairs AS (
    SELECT
        directory, c.is_current IS NOT NULL AS in_current, h.is_current IS NOT NULL AS in_history,
        c.value IS NOT DISTINCT FROM h.value AS agree
    FROM (SELECT * FROM figures WHERE is_current) AS c
    FULL JOIN (SELECT * FROM figures WHERE NOT is_current) AS h USING (directory, series_id, year, period)
)
SELECT
    directory,
    count(*) FILTER (in_current AND in_history AND agree) AS n_equal,
    count(*) FILTER (in_current AND in_history AND NOT agree) AS n_different,
    count(*) FILTER (NOT in_history) AS n_only_current,
    count(*) FILTER (NOT in_current) AS n_only_history
FROM pairs
GROUP BY directory
HAVING bool_or(in_current) AND bool_or(in_history)
