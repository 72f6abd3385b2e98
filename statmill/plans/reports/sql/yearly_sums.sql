-- uses: published_lines
SELECT series_id, year, round(sum(value), 6) AS yearly_sum, count(*) AS n_rows, count(value) AS n_values
FROM published_lines
GROUP BY series_id, year
