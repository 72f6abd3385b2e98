-- uses: series_population_report, best_year_per_series, population_stats
SELECT 'series' AS report, * FROM series_population_report
UNION ALL BY NAME
SELECT 'best_year' AS report, series_id, best_year AS year, max_value AS value FROM best_year_per_series
UNION ALL BY NAME
SELECT 'stats' AS report, * FROM population_stats
