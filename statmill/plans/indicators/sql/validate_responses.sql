-- uses: checked_responses
SELECT response_id, indicator, country_code, verdict, len(items)::INTEGER AS n_records
FROM checked_responses
