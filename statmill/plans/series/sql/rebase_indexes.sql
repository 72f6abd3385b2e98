-- uses: index_points
SELECT series_id, year, period, value, 100 * value / base AS rebased
FROM index_points
JOIN (
    SELECT series_id, round(avg(value), 9) AS base
    FROM index_points
    WHERE year = 2013
    GROUP BY series_id
    HAVING count(*) = 4
) USING (series_id)
WHERE base <> 0
