WITH d AS (
  SELECT DISTINCT computer_id, update_id, state, changed_at FROM install_states WHERE state BETWEEN 0 AND 6
), t AS (
  SELECT computer_id, update_id,
         lag(state) OVER (PARTITION BY computer_id, update_id ORDER BY changed_at, state) AS from_state,
         state AS to_state
  FROM d
)
SELECT from_state, to_state, count(*) AS transitions,
       count(DISTINCT (computer_id, update_id)) AS pairs
FROM t GROUP BY from_state, to_state
