WITH RECURSIVE walk(start_id, node) AS (
  SELECT group_id, group_id FROM target_groups
  UNION
  SELECT w.start_id, g.parent_group_id FROM walk w JOIN target_groups g ON g.group_id = w.node
  WHERE g.parent_group_id IN (SELECT group_id FROM target_groups)
), approved AS (
  SELECT m.computer_id, a.update_id, min(a.created_at) AS approved_at
  FROM memberships m JOIN walk w ON w.start_id = m.group_id JOIN approvals a ON a.group_id = w.node AND a.action = 'Install'
  WHERE m.computer_id IN (SELECT computer_id FROM computers)
    AND a.update_id IN (SELECT update_id FROM updates WHERE severity IS NOT NULL)
  GROUP BY ALL
), history AS (
  SELECT computer_id, update_id, min(changed_at) FILTER (state = 4) AS installed_at, arg_max(state, changed_at) AS state
  FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL
), pairs AS (
  SELECT u.severity, CAST(date_trunc('month', a.approved_at) AS DATE) AS approved_month,
         (epoch_us(h.installed_at) - epoch_us(a.approved_at)) / 86400000000 AS days
  FROM approved a JOIN history h USING (computer_id, update_id) JOIN updates u USING (update_id)
  WHERE h.installed_at >= a.approved_at OR (h.installed_at IS NULL AND h.state IN (2, 3, 5, 6))
)
SELECT severity, approved_month, count(days) AS installed, count(*) - count(days) AS open,
       quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.9) AS p90_days
FROM pairs GROUP BY ALL
