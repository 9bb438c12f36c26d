WITH RECURSIVE walk(start_id, node) AS (
  SELECT group_id, group_id FROM target_groups
  UNION
  SELECT w.start_id, g.parent_group_id FROM walk w JOIN target_groups g ON g.group_id = w.node
  WHERE g.parent_group_id IN (SELECT group_id FROM target_groups)
), approved AS (
  SELECT DISTINCT w.start_id AS group_id, a.update_id FROM walk w JOIN approvals a ON a.group_id = w.node AND a.action = 'Install'
), gaps AS (
  SELECT DISTINCT a.group_id, a.update_id, s.superseding_update_id
  FROM approved a JOIN update_supersedence s ON s.update_id = a.update_id
  WHERE (a.group_id, s.superseding_update_id) NOT IN (SELECT (group_id, update_id) FROM approved)
), chain(update_id, newer) AS (
  SELECT update_id, superseding_update_id FROM update_supersedence
  UNION
  SELECT c.update_id, s.superseding_update_id FROM chain c JOIN update_supersedence s ON s.update_id = c.newer
), later AS (
  SELECT DISTINCT a.group_id, c.update_id FROM chain c JOIN approved a ON a.update_id = c.newer
), lacking AS (
  SELECT m.group_id, h.update_id, count(DISTINCT h.computer_id) AS n
  FROM (SELECT computer_id, update_id, arg_max(state, changed_at) AS state
        FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL) h
  JOIN memberships m ON m.computer_id = h.computer_id
  WHERE h.state IN (2, 3, 5, 6) AND h.computer_id IN (SELECT computer_id FROM computers)
  GROUP BY ALL
)
SELECT g.group_id, t.name AS group_name, g.update_id, g.superseding_update_id, u.title AS superseding_title,
       l.group_id IS NOT NULL AS later_approved, coalesce(k.n, 0) AS computers_lacking
FROM gaps g JOIN target_groups t ON t.group_id = g.group_id
LEFT JOIN updates u ON u.update_id = g.superseding_update_id
LEFT JOIN later l ON l.group_id = g.group_id AND l.update_id = g.superseding_update_id
LEFT JOIN lacking k ON k.group_id = g.group_id AND k.update_id = g.superseding_update_id
