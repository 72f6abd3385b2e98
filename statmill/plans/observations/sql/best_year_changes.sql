-- uses: keyed_lines, stream_best_year
WITH published AS (
    SELECT series_id, year, last(value ORDER BY released_at, value NULLS FIRST) AS value
    FROM keyed_lines
    WHERE received_at IS NULL
    GROUP BY series_id, year, period
),
earlier AS (
    SELECT series_id, year AS old_year, round(sum(value), 6) AS old_value
    FROM published
    WHERE value IS NOT NULL
    GROUP BY series_id, year
    QUALIFY 1 = row_number() OVER (PARTITION BY series_id ORDER BY old_value DESC, year DESC)
)
SELECT series_id, old_year, old_value, best_year AS new_year, max_value AS new_value
FROM earlier FULL JOIN stream_best_year USING (series_id)
WHERE old_year IS DISTINCT FROM best_year OR old_value IS DISTINCT FROM max_value
