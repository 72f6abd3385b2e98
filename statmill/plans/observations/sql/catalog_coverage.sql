-- uses: published_lines
SELECT
    series_id, count(year) AS n_rows, min(year) AS first_year, max(year) AS last_year,
    CASE WHEN count(series_catalog.series_id) = 0 THEN 'unlisted'
         WHEN count(year) = 0 THEN 'no_data'
         WHEN min(year) = begin_year AND max(year) = end_year THEN 'ok'
         ELSE 'span_differs' END AS status
FROM (SELECT * FROM published_lines WHERE series_id <> '' AND year BETWEEN 1900 AND 2099)
FULL JOIN series_catalog USING (series_id)
GROUP BY series_id, begin_year, end_year
