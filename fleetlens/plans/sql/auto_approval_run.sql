WITH RECURSIVE walk(start_id, group_id) AS (
  SELECT group_id, group_id FROM target_groups
  UNION
  SELECT w.start_id, g.parent_group_id FROM walk w JOIN target_groups g ON g.group_id = w.group_id
  WHERE g.parent_group_id IN (SELECT group_id FROM target_groups)
), cur AS (
  SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state
  FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL
), rules AS (
  SELECT server_id, unnest(approval_rules) AS r FROM servers
), approved AS (
  SELECT u.update_id, g.group_id, count(DISTINCT (server_id, r.rule_id)) AS rules
  FROM rules JOIN target_groups g ON list_contains(r.target_groups, g.name)
  JOIN updates u ON (coalesce(len(r.categories), 0) = 0 OR list_contains(r.categories, u.product))
    AND (coalesce(len(r.classifications), 0) = 0 OR list_contains(r.classifications, u.classification))
  WHERE r.enabled AND r.action = 'Install' AND NOT u.is_declined AND NOT u.is_expired
  GROUP BY ALL
), members AS (
  SELECT DISTINCT w.group_id, m.computer_id FROM memberships m JOIN walk w ON w.start_id = m.group_id
  WHERE m.computer_id IN (SELECT computer_id FROM computers)
)
SELECT a.update_id, a.group_id, a.rules,
       (SELECT count(*) FROM members m JOIN cur c ON c.computer_id = m.computer_id
        WHERE m.group_id = a.group_id AND c.update_id = a.update_id AND c.state IN (2, 3, 5, 6)) AS computers_needing
FROM approved a
WHERE NOT EXISTS (SELECT 1 FROM approvals p WHERE p.update_id = a.update_id AND p.group_id = a.group_id AND p.action = 'Install')
