WITH cur AS (SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL),
flags AS (
  SELECT computer_id, bool_or(state IN (2, 3, 5, 6)) AS n, bool_or(state = 5) AS f, bool_or(state = 6) AS r
  FROM cur GROUP BY computer_id
)
SELECT count(*) AS total,
       count(*) FILTER (WHERE c.last_reported IS NULL OR c.last_reported <= TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 30 DAY) AS stale,
       count(*) FILTER (WHERE fl.n) AS needing_updates,
       count(*) FILTER (WHERE fl.f) AS failed_install,
       count(*) FILTER (WHERE fl.r) AS pending_reboot
FROM computers c LEFT JOIN flags fl ON fl.computer_id = c.computer_id
