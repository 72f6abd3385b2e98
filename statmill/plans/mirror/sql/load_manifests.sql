-- uses: manifest_entries
SELECT * FROM manifest_entries
