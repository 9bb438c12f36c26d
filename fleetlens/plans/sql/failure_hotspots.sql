WITH cur AS (
  SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state
  FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL
), attempts AS (
  SELECT c.computer_id, lower(c.os_description) AS operating_system, u.product, count(*) AS n, count(*) FILTER (state = 5) AS bad
  FROM cur JOIN computers c USING (computer_id) JOIN updates u USING (update_id) WHERE state IN (4, 5, 6) GROUP BY ALL
), grouped AS (
  SELECT a.*, m.group_id FROM attempts a
  JOIN (SELECT DISTINCT computer_id, group_id FROM memberships WHERE group_id IN (SELECT group_id FROM target_groups)) m USING (computer_id)
), combos AS (
  SELECT operating_system, NULL AS group_id, product, grouping(operating_system) AS no_os, 1 AS no_group, grouping(product) AS no_product, sum(n) AS n, sum(bad) AS bad
  FROM attempts GROUP BY GROUPING SETS ((operating_system), (product), (operating_system, product))
  UNION ALL
  SELECT operating_system, group_id, product, grouping(operating_system), 0, grouping(product), sum(n), sum(bad)
  FROM grouped GROUP BY GROUPING SETS ((group_id), (operating_system, group_id), (group_id, product), (operating_system, group_id, product))
), large AS (
  SELECT * FROM combos WHERE bad >= 20 AND (no_os = 1 OR operating_system IS NOT NULL)
), whole AS (SELECT sum(n) AS n, sum(bad) AS bad FROM attempts)
SELECT c.operating_system, c.group_id, c.product, CAST(c.n AS BIGINT) AS attempts, CAST(c.bad AS BIGINT) AS failed, (c.bad / c.n) / (w.bad / w.n) AS lift
FROM large c, whole w
WHERE c.bad * w.n * 4 >= 5 * w.bad * c.n AND NOT EXISTS (
  SELECT 1 FROM large p
  WHERE (p.no_os = 1 OR p.operating_system = c.operating_system) AND (p.no_group = 1 OR p.group_id = c.group_id) AND (p.no_product = 1 OR p.product = c.product)
    AND p.no_os + p.no_group + p.no_product > c.no_os + c.no_group + c.no_product AND c.bad * p.n * 4 < 5 * p.bad * c.n)
