WITH cur AS (SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL)
SELECT c.update_id, u.title,
       count(*) FILTER (WHERE state = 4) AS installed,
       count(*) FILTER (WHERE state = 6) AS pending_reboot,
       count(*) FILTER (WHERE state = 5) AS failed,
       count(*) FILTER (WHERE state IN (2, 3)) AS needed,
       count(*) FILTER (WHERE state = 1) AS not_applicable,
       count(*) FILTER (WHERE state = 0) AS unknown,
       CASE WHEN count(*) FILTER (WHERE state <> 1) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE state IN (4, 6))) * 100.0 / count(*) FILTER (WHERE state <> 1) END AS installed_pct
FROM cur c JOIN updates u ON u.update_id = c.update_id
GROUP BY c.update_id, u.title
