-- uses: response_records, counted_responses
SELECT
    format('{0}_data/{1}/{0}_data_{2}.json', indicator, country_code,
           strftime(requested_at, '%Y%m%d_%H%M%S')) AS object_key,
    indicator, country_code, date_trunc('second', requested_at) AS last_modified, year, value, country
FROM response_records
SEMI JOIN counted_responses USING (response_id)
