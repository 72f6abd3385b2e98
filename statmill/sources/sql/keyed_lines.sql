-- uses: typed_lines
SELECT * REPLACE (CASE WHEN NOT isnan(value) THEN value END AS value)
FROM typed_lines
WHERE series_id <> '' AND period <> '' AND year IS NOT NULL
