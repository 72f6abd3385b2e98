-- uses: points
SELECT series_id, year, round(sum(value), 6) AS yearly_sum
FROM points
GROUP BY series_id, year
HAVING count(*) = 4
