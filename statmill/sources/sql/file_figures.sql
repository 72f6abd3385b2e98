-- uses: file_lines
SELECT side, object_key, series_id, year, period, max(value) FILTER (NOT isnan(value)) AS value
FROM file_lines
WHERE series_id <> '' AND period <> '' AND year IS NOT NULL
GROUP BY ALL
