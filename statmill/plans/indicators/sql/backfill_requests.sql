-- uses: current_figures
SELECT
    indicator, country_code, min(year) AS start_year, max(year) AS end_year,
    format('format=json&date={}:{}', min(year), max(year)) AS query
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY indicator, country_code ORDER BY year) AS stretch
    FROM (
        SELECT indicator, country_code, unnest(generate_series(2013, 2018))::INTEGER AS year
        FROM snapshot_files
        EXCEPT
        SELECT indicator, country_code, year FROM current_figures
    )
)
GROUP BY indicator, country_code, stretch
