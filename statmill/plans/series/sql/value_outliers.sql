-- uses: points
SELECT series_id, year, period, value, median, mad
FROM points
JOIN (
    SELECT series_id, round(median(value), 6) AS median, round(mad(value), 6) AS mad
    FROM points
    GROUP BY series_id
    HAVING count(*) >= 8
) USING (series_id)
WHERE mad <> 0 AND round(abs(value - median), 6) > round(6 * mad, 6)
