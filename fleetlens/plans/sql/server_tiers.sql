WITH RECURSIVE walk(start_id, node, depth) AS (
  SELECT server_id, server_id, 0 FROM servers
  UNION ALL
  SELECT w.start_id, s.parent_server_id, w.depth + 1
  FROM walk w JOIN servers s ON s.server_id = w.node
  WHERE s.parent_server_id IN (SELECT server_id FROM servers)
)
SELECT s.server_id, s.server_name,
       arg_max(w.node, w.depth) AS root_server_id, CAST(max(w.depth) AS INTEGER) AS tier,
       (SELECT count(*) FROM walk x WHERE x.node = s.server_id AND x.depth > 0) AS downstream_count
FROM servers s JOIN walk w ON w.start_id = s.server_id
GROUP BY s.server_id, s.server_name
