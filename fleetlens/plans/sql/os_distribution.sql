SELECT min(os_description) AS operating_system, count(*) AS computers
FROM computers GROUP BY lower(os_description)
