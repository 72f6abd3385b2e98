-- uses: typed_lines
SELECT * FROM typed_lines WHERE received_at IS NULL
