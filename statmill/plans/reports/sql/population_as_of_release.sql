-- uses: published_lines, stored_figures
WITH sums AS (
    SELECT series_id, year, released_at, country_code, round(sum(value), 6) AS yearly_sum
    FROM published_lines LEFT JOIN series_catalog USING (series_id)
    WHERE series_id <> '' AND year IS NOT NULL
    GROUP BY ALL
),
known AS (
    SELECT country_code, released_at, last(object_key ORDER BY last_modified, object_key) AS object_key
    FROM (SELECT DISTINCT country_code, released_at FROM sums)
    JOIN snapshot_files USING (country_code)
    WHERE indicator = 'population' AND last_modified <= released_at
    GROUP BY country_code, released_at
)
SELECT series_id, year, released_at, yearly_sum, object_key, value AS population
FROM sums
LEFT JOIN known USING (country_code, released_at)
LEFT JOIN stored_figures USING (object_key, year)
