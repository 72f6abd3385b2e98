-- uses: file_lines
SELECT * EXCLUDE (side) FROM file_lines WHERE side = 'stored'
