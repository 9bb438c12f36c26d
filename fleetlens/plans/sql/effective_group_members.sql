WITH RECURSIVE walk(descendant_id, group_id, depth) AS (
  SELECT group_id, group_id, 0 FROM target_groups
  UNION ALL
  SELECT w.descendant_id, g.parent_group_id, w.depth + 1
  FROM walk w JOIN target_groups g ON g.group_id = w.group_id
  WHERE g.parent_group_id IN (SELECT group_id FROM target_groups)
)
SELECT w.group_id, m.computer_id, bool_or(w.depth = 0) AS direct, CAST(min(w.depth) AS INTEGER) AS min_depth
FROM memberships m JOIN walk w ON w.descendant_id = m.group_id
WHERE m.computer_id IN (SELECT computer_id FROM computers)
GROUP BY w.group_id, m.computer_id
