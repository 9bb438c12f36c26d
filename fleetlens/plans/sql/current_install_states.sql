-- latest valid state per (computer, update); larger state wins an exact tie
SELECT computer_id, update_id,
       arg_max(state, epoch_us(changed_at) * 8 + state) AS state,
       max(changed_at) AS changed_at
FROM install_states
WHERE state BETWEEN 0 AND 6
GROUP BY computer_id, update_id
