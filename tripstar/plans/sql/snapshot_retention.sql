SELECT old.version_id, old.table_name, old.committed_at, old.size_bytes, count(*) AS newer_versions
FROM table_versions old
JOIN table_versions newer ON newer.table_name = old.table_name AND newer.removed_at IS NULL
    AND (newer.committed_at > old.committed_at
         OR newer.committed_at = old.committed_at AND newer.version_id > old.version_id)
WHERE old.committed_at IS NOT NULL AND old.removed_at IS NULL
GROUP BY ALL
HAVING count(*) >= 3
