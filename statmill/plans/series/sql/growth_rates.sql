-- uses: index_points
SELECT
    series_id, year, period, value,
    100 * (value - max(value) OVER last_quarter) / nullif(max(value) OVER last_quarter, 0) AS qoq_pct,
    100 * (value - max(value) OVER last_year) / nullif(max(value) OVER last_year, 0) AS yoy_pct,
    CASE WHEN count(*) OVER last_four = 4 THEN avg(value) OVER last_four END AS moving_mean
FROM index_points
WINDOW
    series AS (PARTITION BY series_id ORDER BY quarter_no),
    last_quarter AS (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
    last_year AS (series RANGE BETWEEN 4 PRECEDING AND 4 PRECEDING),
    last_four AS (series RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
