-- uses: counted_responses
SELECT
    indicator, country_code, requested_at,
    max(expected_pages) AS expected_pages,
    count(response_id) AS n_pages,
    coalesce(sum(len(items)), 0)::BIGINT AS n_records
FROM (
    SELECT DISTINCT indicator, country_code, date_trunc('second', requested_at) AS requested_at
    FROM api_responses
)
LEFT JOIN counted_responses USING (indicator, country_code, requested_at)
GROUP BY indicator, country_code, requested_at
HAVING count(response_id) = 0 OR count(response_id) < max(expected_pages)
