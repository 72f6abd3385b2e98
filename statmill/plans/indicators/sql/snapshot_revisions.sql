-- uses: stored_figures
WITH pairs AS (
    SELECT
        object_key,
        lag(object_key) OVER (
            PARTITION BY indicator, country_code ORDER BY last_modified, object_key) AS previous_key
    FROM (SELECT DISTINCT indicator, country_code, last_modified, object_key FROM stored_figures)
    QUALIFY previous_key IS NOT NULL
)
SELECT
    object_key, previous_key, year,
    CASE WHEN old_value IS NULL THEN 'added'
         WHEN new_value IS NULL THEN 'dropped'
         ELSE 'restated' END AS change,
    old_value, new_value
FROM (SELECT pairs.*, year, value AS new_value FROM pairs JOIN stored_figures USING (object_key))
FULL JOIN (
    SELECT pairs.*, year, value AS old_value
    FROM pairs JOIN stored_figures ON stored_figures.object_key = previous_key
) USING (object_key, previous_key, year)
WHERE old_value IS DISTINCT FROM new_value
