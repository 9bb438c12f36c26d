SELECT c.name AS computer_name, c.os_description AS operating_system, c.computer_id, c.ip_address,
       c.last_reported, c.last_sync
FROM computers c
WHERE c.computer_id IN (
  SELECT m.computer_id FROM memberships m JOIN target_groups g ON g.group_id = m.group_id
  WHERE lower(g.name) = 'unassigned computers')
