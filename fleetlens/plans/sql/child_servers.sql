SELECT c.server_name AS child_server, c.version, p.server_name AS upstream_server, c.last_sync,
       c.syncs_from_downstream, c.last_rollup, c.is_replica
FROM servers c JOIN servers p ON p.server_id = c.parent_server_id
