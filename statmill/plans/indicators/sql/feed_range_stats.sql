-- uses: stored_records
SELECT
    indicator, country_code, count(value) AS n_values, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value
FROM (SELECT DISTINCT indicator, country_code FROM snapshot_files)
LEFT JOIN (SELECT * FROM stored_records WHERE is_newest AND year BETWEEN 2013 AND 2018)
    USING (indicator, country_code)
GROUP BY indicator, country_code
