-- uses: stored_records
SELECT country_code, year, value AS population
FROM stored_records
WHERE indicator = 'population' AND is_newest
