WITH cur AS (SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL),
flags AS (SELECT update_id, bool_or(state IN (2, 3, 5, 6)) AS n, bool_or(state = 5) AS e FROM cur GROUP BY update_id)
SELECT count(*) AS total,
       count(*) FILTER (WHERE f.n) AS needed,
       count(*) FILTER (WHERE u.update_id IN (SELECT update_id FROM approvals WHERE action = 'Install')) AS approved,
       count(*) FILTER (WHERE u.is_declined) AS declined,
       count(*) FILTER (WHERE f.e) AS client_errors,
       count(*) FILTER (WHERE u.is_expired) AS expired
FROM updates u LEFT JOIN flags f ON f.update_id = u.update_id
