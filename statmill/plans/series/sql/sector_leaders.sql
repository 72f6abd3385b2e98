-- uses: points
SELECT
    sector_code,
    duration_code,
    (row_number() OVER (
        PARTITION BY sector_code, duration_code ORDER BY max_value DESC, series_id))::INTEGER AS place,
    series_id,
    best_year,
    max_value,
    (SELECT label FROM code_lists WHERE kind = 'sector' AND code = sector_code) AS sector_label,
    (SELECT label FROM code_lists WHERE kind = 'measure' AND code = measure_code) AS measure_label
FROM (
    SELECT series_id, year AS best_year, round(sum(value), 6) AS max_value
    FROM points
    GROUP BY series_id, year
    QUALIFY 1 = row_number() OVER (PARTITION BY series_id ORDER BY max_value DESC, year DESC)
)
JOIN series_catalog USING (series_id)
WHERE sector_code IS NOT NULL AND duration_code IS NOT NULL
QUALIFY place <= 5
