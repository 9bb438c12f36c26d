WITH cur AS (SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL), lists AS (SELECT m.computer_id, string_agg(g.name, ', ' ORDER BY g.name) AS target_groups FROM memberships m JOIN target_groups g ON g.group_id = m.group_id GROUP BY m.computer_id)
SELECT c.name AS computer_name, c.computer_id, c.ip_address, l.target_groups
FROM computers c LEFT JOIN lists l ON l.computer_id = c.computer_id
WHERE c.computer_id IN (SELECT computer_id FROM cur WHERE state = 6)
