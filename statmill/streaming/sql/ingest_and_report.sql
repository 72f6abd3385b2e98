-- uses: ingested_records, series_observations, best_year_per_series
WITH reported AS (
    SELECT
        object_key,
        avg(value) FILTER (year BETWEEN 2013 AND 2018) AS mean_population,
        stddev_samp(value) FILTER (year BETWEEN 2013 AND 2018) AS stddev_population
    FROM ingested_records
    WHERE indicator = 'population' AND country_code = 'XAA'
    GROUP BY object_key
),
report_lines AS (
    SELECT object_key, unnest((SELECT list(series_observations) FROM series_observations), recursive := true)
    FROM reported
)
SELECT 'series' AS report, object_key, series_id, year, period, value, population
FROM report_lines
LEFT JOIN (SELECT object_key, year, value AS population FROM ingested_records) USING (object_key, year)
UNION ALL BY NAME
SELECT 'stats' AS report, * FROM reported
UNION ALL BY NAME
SELECT DISTINCT 'announced' AS report, object_key FROM ingested_records
UNION ALL BY NAME
SELECT 'best_year' AS report, series_id, best_year AS year, max_value AS value
FROM best_year_per_series
WHERE EXISTS (FROM reported)
