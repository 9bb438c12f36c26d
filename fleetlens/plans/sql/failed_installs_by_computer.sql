WITH cur AS (SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL), lists AS (SELECT m.computer_id, string_agg(g.name, ', ' ORDER BY g.name) AS target_groups FROM memberships m JOIN target_groups g ON g.group_id = m.group_id GROUP BY m.computer_id),
f AS (
  SELECT c.computer_id, string_agg(u.title, ', ' ORDER BY u.title) AS updates
  FROM cur c JOIN updates u ON u.update_id = c.update_id WHERE c.state = 5 GROUP BY c.computer_id
)
SELECT k.name AS computer_name, k.computer_id, k.ip_address, l.target_groups, f.updates
FROM computers k JOIN f ON f.computer_id = k.computer_id LEFT JOIN lists l ON l.computer_id = k.computer_id
