-- uses: complete_years, current_figures
SELECT
    series_id, country_code, count(*) AS n_years,
    CASE WHEN count(DISTINCT yearly_sum) > 1 AND count(DISTINCT value) > 1
         THEN round(corr(yearly_sum, value), 9) END AS correlation
FROM complete_years
JOIN series_catalog USING (series_id)
JOIN current_figures USING (country_code, year)
WHERE indicator = 'population'
GROUP BY series_id, country_code
HAVING count(*) >= 3
