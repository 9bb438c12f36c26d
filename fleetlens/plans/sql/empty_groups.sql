SELECT name, group_id FROM target_groups
WHERE lower(name) <> 'unassigned computers'
  AND group_id NOT IN (SELECT group_id FROM memberships)
