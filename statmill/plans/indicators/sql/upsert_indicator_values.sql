-- uses: current_figures, response_records
SELECT
    indicator, country_code, year, coalesce(fetched, value) AS value,
    CASE WHEN value IS NULL THEN 'inserted'
         WHEN fetched <> value THEN 'updated'
         ELSE 'kept' END AS action
FROM current_figures
FULL JOIN (
    SELECT indicator, country_code, year, last(value ORDER BY requested_at, response_id, value) AS fetched
    FROM response_records
    WHERE year IS NOT NULL AND value IS NOT NULL
    GROUP BY indicator, country_code, year
) USING (indicator, country_code, year)
