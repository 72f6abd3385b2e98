-- uses: published_values
SELECT
    series_id,
    year,
    max(value) FILTER (period = 'Q01') AS q01,
    max(value) FILTER (period = 'Q02') AS q02,
    max(value) FILTER (period = 'Q03') AS q03,
    max(value) FILTER (period = 'Q04') AS q04,
    max(value) FILTER (period = 'Q05') AS q05,
    (count(*) FILTER (period <> 'Q05'))::INTEGER AS n_quarters
FROM published_values
WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05')
GROUP BY series_id, year
