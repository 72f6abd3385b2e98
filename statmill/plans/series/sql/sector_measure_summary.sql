-- uses: points
SELECT
    duration_code, year,
    ['measure', 'sector', 'all'][1 + grouping(sector_code) + grouping(measure_code)] AS level,
    sector_code, measure_code, count(DISTINCT series_id) AS n_series, count(*) AS n_points,
    round(avg(value), 9) AS mean_value, round(stddev_samp(value), 9) AS stddev_value
FROM points JOIN series_catalog USING (series_id)
GROUP BY duration_code, year, ROLLUP (sector_code, measure_code)
