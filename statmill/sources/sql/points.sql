-- uses: published_values
SELECT *, year::BIGINT * 4 + list_position(['Q01', 'Q02', 'Q03', 'Q04'], period) - 1 AS quarter_no
FROM published_values
WHERE year BETWEEN 1900 AND 2099 AND period IN ('Q01', 'Q02', 'Q03', 'Q04')
