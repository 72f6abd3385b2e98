-- uses: yearly_sums
SELECT series_id, year AS best_year, yearly_sum AS max_value
FROM yearly_sums
QUALIFY 1 = row_number() OVER (
    PARTITION BY series_id ORDER BY yearly_sum DESC NULLS LAST, year DESC NULLS LAST)
