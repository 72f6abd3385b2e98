-- uses: population_by_country
SELECT avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM population_by_country
WHERE country_code = 'XAA' AND year BETWEEN 2013 AND 2018
