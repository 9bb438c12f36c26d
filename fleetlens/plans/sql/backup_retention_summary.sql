WITH f AS (SELECT DISTINCT s.server_name AS host, b.path, b.size_bytes, b.modified_at FROM servers s, unnest(s.backup_files) t(b))
SELECT s.server_name, count(f.path) AS files, coalesce(sum(f.size_bytes), 0) AS bytes,
       count(f.path) FILTER (WHERE date_diff('day', CAST(f.modified_at AS DATE), DATE '2024-01-31') >= 30) AS expired_files,
       coalesce(sum(f.size_bytes) FILTER (WHERE date_diff('day', CAST(f.modified_at AS DATE), DATE '2024-01-31') >= 30), 0) AS expired_bytes,
       max(f.modified_at) AS newest_backup_at
FROM servers s LEFT JOIN f ON f.host = s.server_name
GROUP BY s.server_name
