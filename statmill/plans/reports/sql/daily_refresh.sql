-- uses: file_lines, ingested_records, stored_records
WITH mirrored AS (
    SELECT series_id, year, period, value
    FROM file_lines
    WHERE side = 'synced' AND object_key LIKE '%.Current'
),
newest AS (
    SELECT year, value AS population
    FROM (
        SELECT object_key, indicator, country_code, last_modified, year, value, true AS ingested
        FROM ingested_records
        UNION ALL
        SELECT object_key, indicator, country_code, last_modified, year, value, false
        FROM snapshot_files
        LEFT JOIN stored_records USING (object_key, indicator, country_code, last_modified)
    )
    WHERE indicator = 'population' AND country_code = 'XAA'
    QUALIFY 1 = rank() OVER (ORDER BY last_modified DESC, object_key DESC, ingested DESC)
)
SELECT 'series' AS report, mirrored.*, population
FROM mirrored LEFT JOIN newest USING (year)
WHERE series_id = 'PRS30006032' AND period = 'Q01'
UNION ALL BY NAME
SELECT 'best_year' AS report, series_id, year, total AS value
FROM (SELECT series_id, year, round(sum(value), 6) AS total FROM mirrored GROUP BY series_id, year)
QUALIFY 1 = row_number() OVER (PARTITION BY series_id ORDER BY total DESC NULLS LAST, year DESC NULLS LAST)
UNION ALL BY NAME
SELECT 'stats' AS report, avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM newest
WHERE year BETWEEN 2013 AND 2018
