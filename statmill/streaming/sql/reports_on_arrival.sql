-- uses: stored_records, series_observations
WITH reported AS (
    SELECT
        object_key,
        avg(value) FILTER (year BETWEEN 2013 AND 2018) AS mean_population,
        stddev_samp(value) FILTER (year BETWEEN 2013 AND 2018) AS stddev_population
    FROM stored_records
    WHERE indicator = 'population' AND country_code = 'XAA'
        AND object_key IN (SELECT object_key FROM queue_messages WHERE event_name = 'created')
    GROUP BY object_key
),
report_lines AS (
    SELECT *, unnest((SELECT list(series_observations) FROM series_observations), recursive := true)
    FROM reported
)
SELECT object_key, series_id, year, period, value, population, mean_population, stddev_population
FROM report_lines
LEFT JOIN (SELECT object_key, year, value AS population FROM stored_records) USING (object_key, year)
