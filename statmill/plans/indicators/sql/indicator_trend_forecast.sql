-- uses: current_figures
SELECT
    indicator, country_code, year, n_years, round(rise, 6) AS slope,
    round(intercept + rise * (year - 2000), 6) AS forecast
FROM (
    SELECT
        indicator, country_code, max(year) + unnest([1, 2, 3]) AS year, count(*) AS n_years,
        regr_slope(value, year - 2000) AS rise, regr_intercept(value, year - 2000) AS intercept
    FROM current_figures
    GROUP BY indicator, country_code
    HAVING count(*) >= 3
)
