-- uses: points
SELECT *
FROM points
WHERE series_id IN (SELECT series_id FROM series_catalog WHERE duration_code = '3')
