-- uses: index_points
WITH RECURSIVE
sectors AS (SELECT * FROM code_lists WHERE kind = 'sector'),
memberships AS (
    SELECT code AS own_code, code FROM sectors
    UNION
    SELECT own_code, parent_code FROM memberships JOIN sectors USING (code)
)
SELECT
    code AS sector_code, year, label, count(DISTINCT series_id) AS n_series, count(*) AS n_points,
    avg(value) AS mean_value
FROM index_points
JOIN series_catalog USING (series_id)
JOIN memberships ON own_code = series_catalog.sector_code
JOIN sectors USING (code)
GROUP BY code, year, label
