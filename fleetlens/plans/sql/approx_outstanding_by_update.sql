WITH cur AS (SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL)
SELECT c.update_id, u.title, count(DISTINCT c.computer_id) AS computers
FROM cur c LEFT JOIN updates u ON u.update_id = c.update_id
WHERE c.state IN (2, 3, 5, 6)
GROUP BY c.update_id, u.title
