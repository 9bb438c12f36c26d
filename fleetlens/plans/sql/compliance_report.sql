WITH o AS (
WITH RECURSIVE walk(group_id) AS (
  SELECT group_id FROM target_groups WHERE lower(name) = lower('All Computers')
  UNION ALL
  SELECT g.parent_group_id FROM walk w JOIN target_groups g ON g.group_id = w.group_id
  WHERE g.parent_group_id IN (SELECT group_id FROM target_groups)
), approved AS (
  SELECT u.update_id FROM updates u
  WHERE u.severity IS NOT NULL AND EXISTS (
    SELECT 1 FROM approvals a WHERE a.update_id = u.update_id AND a.action = 'Install'
      AND a.group_id IN (SELECT group_id FROM walk)
      AND date_diff('day', CAST(a.created_at AS DATE), DATE '2024-01-31') > 7)
), cur AS (
  SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state
  FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL
)
SELECT c.computer_id, k.name AS computer_name, c.update_id, c.state
FROM cur c JOIN computers k ON k.computer_id = c.computer_id
WHERE c.state IN (2, 3, 5, 6)
  AND c.update_id IN (SELECT update_id FROM approved)
  AND c.computer_id IN (SELECT computer_id FROM memberships
                        WHERE group_id = (SELECT group_id FROM target_groups WHERE lower(name) = lower('All Computers')))
)
SELECT min(computer_name) AS computer_name, count(*) AS missing_updates
FROM o GROUP BY lower(computer_name)
