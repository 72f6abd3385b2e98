-- uses: keyed_lines
SELECT
    series_id, year, period, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
    count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value,
    count(DISTINCT value) > 1 AS conflict
FROM keyed_lines
WHERE received_at IS NULL
GROUP BY series_id, year, period
HAVING count(*) > 1
