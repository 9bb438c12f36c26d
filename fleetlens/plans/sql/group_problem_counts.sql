WITH cur AS (SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL),
flags AS (
  SELECT computer_id, bool_or(state = 6) AS r, bool_or(state = 5) AS f FROM cur GROUP BY computer_id
), per AS (
  SELECT lower(g.name) AS k, min(g.name) AS name, m.computer_id, bool_or(fl.r) AS r, bool_or(fl.f) AS f
  FROM memberships m JOIN target_groups g ON g.group_id = m.group_id JOIN flags fl ON fl.computer_id = m.computer_id
  GROUP BY lower(g.name), m.computer_id
)
SELECT min(name) AS group_name, count(*) FILTER (WHERE r) AS pending_reboot, count(*) FILTER (WHERE f) AS failed
FROM per GROUP BY k
HAVING count(*) FILTER (WHERE r) > 0 OR count(*) FILTER (WHERE f) > 0
