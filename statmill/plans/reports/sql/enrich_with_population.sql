-- uses: published_lines, population_by_country
SELECT series_id, year, period, value, country_code, population
FROM published_lines
LEFT JOIN series_catalog USING (series_id)
LEFT JOIN population_by_country USING (country_code, year)
