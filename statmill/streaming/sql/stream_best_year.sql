-- uses: winning_lines
SELECT series_id, year AS best_year, round(sum(value), 6) AS max_value
FROM winning_lines
WHERE value IS NOT NULL
GROUP BY series_id, year
QUALIFY 1 = row_number() OVER (PARTITION BY series_id ORDER BY max_value DESC, year DESC)
