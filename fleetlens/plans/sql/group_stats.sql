SELECT count(*) AS total_groups,
       count(*) FILTER (WHERE lower(name) <> 'unassigned computers'
                        AND group_id NOT IN (SELECT group_id FROM memberships)) AS empty_groups
FROM target_groups
