-- uses: published_lines
SELECT
    file_name,
    CASE WHEN coalesce(series_id, '') = '' THEN 'no_series'
         WHEN coalesce(year, 0) NOT BETWEEN 1900 AND 2099 THEN 'bad_year'
         WHEN coalesce(period, '') NOT IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05') THEN 'bad_period'
         WHEN coalesce(value_text, '') IN ('', '-') THEN 'missing_value'
         WHEN value IS NULL OR isnan(value) THEN 'bad_value'
         ELSE 'ok' END AS verdict,
    count(*) AS n_rows
FROM published_lines
GROUP BY ALL
