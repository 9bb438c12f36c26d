SELECT m.computer_id, string_agg(g.name, ', ' ORDER BY g.name) AS target_groups FROM memberships m JOIN target_groups g ON g.group_id = m.group_id GROUP BY m.computer_id
