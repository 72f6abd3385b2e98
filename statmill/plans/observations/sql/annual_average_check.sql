-- uses: quarterly_wide_table
SELECT
    series_id, year, q05 AS published,
    round((q01 + q02 + q03 + q04) / 4, 6) AS computed,
    round(q05 - (q01 + q02 + q03 + q04) / 4, 6) AS difference
FROM quarterly_wide_table
WHERE abs(difference) > 0.05
