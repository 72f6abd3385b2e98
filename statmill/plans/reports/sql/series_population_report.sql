-- uses: series_observations, population_by_country
SELECT series_observations.*, population
FROM series_observations
LEFT JOIN (SELECT * FROM population_by_country WHERE country_code = 'XAA') USING (year)
