WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-08-01', DATE '2024-02-01', INTERVAL 1 DAY) t(d)
), rows AS (
  SELECT computer_id, update_id, state, changed_at FROM install_states WHERE state BETWEEN 0 AND 6
), eod AS (
  SELECT d.day, r.computer_id, r.update_id,
         arg_max(r.state, epoch_us(r.changed_at) * 8 + r.state) AS state
  FROM days d JOIN rows r ON CAST(r.changed_at AS DATE) <= d.day
  GROUP BY d.day, r.computer_id, r.update_id
)
SELECT d.day,
       count(e.state) FILTER (WHERE e.state IN (2, 3, 5, 6)) AS pairs_outstanding,
       count(e.state) FILTER (WHERE e.state = 5) AS pairs_failed,
       count(e.state) FILTER (WHERE e.state = 6) AS pairs_pending_reboot
FROM days d LEFT JOIN eod e ON e.day = d.day
GROUP BY d.day
