WITH RECURSIVE named AS (
  SELECT group_id FROM target_groups WHERE lower(name) = lower('All Computers')
), walk(group_id, depth) AS (
  SELECT group_id, 0 FROM named
  UNION ALL
  SELECT g.parent_group_id, w.depth + 1
  FROM walk w JOIN target_groups g ON g.group_id = w.group_id
  WHERE g.parent_group_id IN (SELECT group_id FROM target_groups)
)
SELECT group_id, CAST(depth AS INTEGER) AS depth FROM walk
