SELECT s.server_name, r.name, r.rule_id, r.enabled, r.action,
       coalesce(array_to_string(r.categories, ', '), '') AS categories,
       coalesce(array_to_string(r.classifications, ', '), '') AS classifications,
       coalesce(array_to_string(r.target_groups, ', '), '') AS target_groups
FROM (SELECT server_name, unnest(approval_rules) AS r FROM servers) s(server_name, r)
