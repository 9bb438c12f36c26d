WITH marked AS (
  SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY computer_id, update_id ORDER BY changed_at) AS starts
  FROM (SELECT DISTINCT computer_id, update_id, state, changed_at FROM install_states WHERE state BETWEEN 0 AND 6)
), numbered AS (
  SELECT *, count_if(starts) OVER (PARTITION BY computer_id, update_id ORDER BY changed_at) AS period FROM marked
), periods AS (
  SELECT computer_id, update_id, period, min(state) AS state, min(changed_at) AS valid_from, count(*) AS reports
  FROM numbered GROUP BY ALL
)
SELECT computer_id, update_id, state, valid_from,
       lead(valid_from) OVER (PARTITION BY computer_id, update_id ORDER BY period) AS valid_to, reports
FROM periods
