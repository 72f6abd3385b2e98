-- uses: pending_deletions, listed_file_actions, manifest_entries
SELECT directory, gone.name AS old_name, arrived.name AS new_name, hash
FROM pending_deletions AS gone
JOIN (SELECT * FROM listed_file_actions ANTI JOIN manifest_entries USING (directory, name)) AS arrived
    USING (directory, hash)
