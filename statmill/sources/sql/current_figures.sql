-- uses: stored_figures
SELECT indicator, country_code, year, value, object_key FROM stored_figures WHERE is_newest
