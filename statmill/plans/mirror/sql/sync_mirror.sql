-- uses: listed_file_actions, pending_deletions
SELECT directory, name, action, hash FROM listed_file_actions
UNION ALL
SELECT directory, name, 'deleted', NULL FROM pending_deletions
