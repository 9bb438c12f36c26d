WITH cur AS (SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL)
SELECT min(u.title) AS update_title, string_agg(k.name, ', ' ORDER BY k.name) AS computer_names
FROM cur c JOIN updates u ON u.update_id = c.update_id JOIN computers k ON k.computer_id = c.computer_id
WHERE c.state = 5
GROUP BY lower(u.title)
