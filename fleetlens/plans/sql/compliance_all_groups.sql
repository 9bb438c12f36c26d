WITH RECURSIVE walk(start_id, group_id) AS (
  SELECT group_id, group_id FROM target_groups
  UNION ALL
  SELECT w.start_id, g.parent_group_id FROM walk w JOIN target_groups g ON g.group_id = w.group_id
  WHERE g.parent_group_id IN (SELECT group_id FROM target_groups)
), approved AS (
  SELECT DISTINCT w.start_id AS group_id, a.update_id
  FROM walk w JOIN approvals a ON a.group_id = w.group_id
  JOIN updates u ON u.update_id = a.update_id
  WHERE u.severity IS NOT NULL AND a.action = 'Install'
    AND date_diff('day', CAST(a.created_at AS DATE), DATE '2024-01-31') > 7
), cur AS (
  SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state
  FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL
), pairs AS (
  SELECT m.group_id, c.computer_id, c.update_id
  FROM cur c JOIN memberships m ON m.computer_id = c.computer_id
  JOIN approved p ON p.group_id = m.group_id AND p.update_id = c.update_id
  WHERE c.state IN (2, 3, 5, 6) AND c.computer_id IN (SELECT computer_id FROM computers)
)
SELECT g.group_id, g.name AS group_name,
       count(DISTINCT p.computer_id) AS computers, count(p.computer_id) AS pairs,
       count(DISTINCT p.update_id) AS updates
FROM target_groups g LEFT JOIN pairs p ON p.group_id = g.group_id
GROUP BY g.group_id, g.name
