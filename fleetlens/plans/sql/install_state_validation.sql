SELECT * FROM (
  SELECT computer_id, update_id, state, changed_at,
         CASE WHEN state NOT BETWEEN 0 AND 6 THEN 'bad_state'
              WHEN computer_id NOT IN (SELECT computer_id FROM computers) THEN 'unknown_computer'
              WHEN update_id NOT IN (SELECT update_id FROM updates) THEN 'unknown_update' END AS reason,
         count(*) AS copies
  FROM install_states GROUP BY computer_id, update_id, state, changed_at
) WHERE reason IS NOT NULL
