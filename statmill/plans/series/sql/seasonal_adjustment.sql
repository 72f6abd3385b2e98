-- uses: points
WITH trended AS (
    SELECT
        *,
        CASE WHEN count(*) OVER five = 5 THEN (sum(value) OVER five + sum(value) OVER three) / 8 END AS smooth
    FROM points
    WHERE series_id IN (SELECT series_id FROM series_catalog WHERE seasonal = 'U')
    WINDOW
        series AS (PARTITION BY series_id ORDER BY quarter_no),
        five AS (series RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING),
        three AS (series RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)
),
effects AS (
    SELECT series_id, period, avg(value - smooth) - avg(avg(value - smooth)) OVER own AS effect
    FROM trended
    WHERE smooth IS NOT NULL
    GROUP BY series_id, period
    WINDOW own AS (PARTITION BY series_id)
    QUALIFY count(*) OVER own = 4
)
SELECT
    series_id, year, period, value, round(smooth, 9) AS trend, round(effect, 9) AS seasonal,
    round(value - effect, 9) AS adjusted
FROM trended JOIN effects USING (series_id, period)
