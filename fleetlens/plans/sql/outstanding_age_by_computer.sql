WITH RECURSIVE walk(group_id) AS (
  SELECT group_id FROM target_groups WHERE lower(name) = lower('All Computers')
  UNION ALL
  SELECT g.parent_group_id FROM walk w JOIN target_groups g ON g.group_id = w.group_id
  WHERE g.parent_group_id IN (SELECT group_id FROM target_groups)
), ok AS (
  SELECT a.update_id, min(a.created_at) AS approved_at
  FROM approvals a JOIN updates u ON u.update_id = a.update_id
  WHERE u.severity IS NOT NULL AND a.action = 'Install' AND a.group_id IN (SELECT group_id FROM walk)
    AND date_diff('day', CAST(a.created_at AS DATE), DATE '2024-01-31') > 7
  GROUP BY a.update_id
), cur AS (
  SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state
  FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL
)
SELECT c.computer_id, min(k.name) AS computer_name, count(*) AS outstanding,
       min(ok.approved_at) AS oldest_approved_at,
       CAST(date_diff('day', CAST(min(ok.approved_at) AS DATE), DATE '2024-01-31') AS INTEGER) AS days_exposed
FROM cur c JOIN ok ON ok.update_id = c.update_id JOIN computers k ON k.computer_id = c.computer_id
WHERE c.state IN (2, 3, 5, 6)
  AND c.computer_id IN (SELECT computer_id FROM memberships
                        WHERE group_id = (SELECT group_id FROM target_groups WHERE lower(name) = lower('All Computers')))
GROUP BY c.computer_id
