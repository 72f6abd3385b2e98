-- uses: current_figures
SELECT
    indicator, country_code, year, value,
    100 * (value::DOUBLE - previous) / nullif(previous, 0) AS growth_pct,
    value / nullif(sum(value) OVER (PARTITION BY indicator, year), 0) AS share,
    (rank() OVER (PARTITION BY indicator, year ORDER BY value DESC))::INTEGER AS country_rank
FROM current_figures
LEFT JOIN (SELECT indicator, country_code, year + 1 AS year, value AS previous FROM current_figures)
    USING (indicator, country_code, year)
