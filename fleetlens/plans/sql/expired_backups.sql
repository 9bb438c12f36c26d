SELECT host, path, size_bytes, CAST(date_diff('day', CAST(modified_at AS DATE), DATE '2024-01-31') AS INTEGER) AS age_days
FROM (SELECT DISTINCT s.server_name AS host, b.path, b.size_bytes, b.modified_at FROM servers s, unnest(s.backup_files) t(b)) WHERE date_diff('day', CAST(modified_at AS DATE), DATE '2024-01-31') >= 30
