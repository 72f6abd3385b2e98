-- uses: complete_years
SELECT
    series_id,
    (row_number() OVER (PARTITION BY series_id ORDER BY yearly_sum DESC, year DESC))::INTEGER AS place,
    year,
    yearly_sum
FROM complete_years
QUALIFY place <= 3
