-- uses: checked_responses
SELECT * REPLACE (date_trunc('second', requested_at) AS requested_at)
FROM checked_responses
WHERE verdict = 'ok'
QUALIFY response_id = max(response_id) OVER (
    PARTITION BY indicator, country_code, date_trunc('second', requested_at), page)
