WITH RECURSIVE walk(descendant_id, group_id, depth) AS (
  SELECT group_id, group_id, 0 FROM target_groups
  UNION ALL
  SELECT w.descendant_id, g.parent_group_id, w.depth + 1
  FROM walk w JOIN target_groups g ON g.group_id = w.group_id
  WHERE g.parent_group_id IN (SELECT group_id FROM target_groups)
)
SELECT group_id, descendant_id, CAST(depth AS INTEGER) AS depth FROM walk
