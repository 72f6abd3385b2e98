-- uses: usable_contents
SELECT * EXCLUDE (content, object_key) FROM usable_contents
