WITH RECURSIVE walk(group_id) AS (
  SELECT group_id FROM target_groups WHERE lower(name) = lower('All Computers')
  UNION ALL
  SELECT g.parent_group_id FROM walk w JOIN target_groups g ON g.group_id = w.group_id
  WHERE g.parent_group_id IN (SELECT group_id FROM target_groups)
)
SELECT u.update_id FROM updates u
WHERE u.severity IS NOT NULL
  AND EXISTS (
    SELECT 1 FROM approvals a
    WHERE a.update_id = u.update_id AND a.action = 'Install'
      AND a.group_id IN (SELECT group_id FROM walk)
      AND date_diff('day', CAST(a.created_at AS DATE), DATE '2024-01-31') > 7)
