WITH lists AS (SELECT m.computer_id, string_agg(g.name, ', ' ORDER BY g.name) AS target_groups FROM memberships m JOIN target_groups g ON g.group_id = m.group_id GROUP BY m.computer_id)
SELECT c.name AS computer_name, c.computer_id, c.ip_address, c.last_reported, c.last_sync, l.target_groups
FROM computers c LEFT JOIN lists l ON l.computer_id = c.computer_id
WHERE c.last_reported IS NULL OR c.last_reported <= TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 30 DAY
