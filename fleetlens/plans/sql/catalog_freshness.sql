WITH RECURSIVE tree AS (
  SELECT DISTINCT server_id, server_name, parent_server_id FROM servers
), runs AS (
  SELECT DISTINCT server_id, started_at, finished_at FROM sync_history WHERE result = 'Succeeded' AND finished_at IS NOT NULL
), held AS (
  SELECT t.server_id AS start_id, t.server_id, t.parent_server_id, 0 AS depth,
         (SELECT max(started_at) FROM runs r WHERE r.server_id = t.server_id AND r.finished_at <= TIMESTAMPTZ '2024-01-31 12:00:00+00') AS moment
  FROM tree t
  UNION ALL
  SELECT h.start_id, p.server_id, any_value(p.parent_server_id), any_value(h.depth) + 1, max(r.started_at)
  FROM held h JOIN tree p ON p.server_id = h.parent_server_id
  LEFT JOIN runs r ON r.server_id = p.server_id AND r.finished_at <= h.moment
  GROUP BY h.start_id, p.server_id
), found AS (
  SELECT start_id, max(depth) AS tier, max(moment) FILTER (depth = 0) AS last_sync_at, arg_max_null(moment, depth) AS catalog_at
  FROM held GROUP BY start_id
)
SELECT server_id, server_name, CAST(tier AS INTEGER) AS tier, last_sync_at, catalog_at,
       (epoch_us(TIMESTAMPTZ '2024-01-31 12:00:00+00') - epoch_us(catalog_at)) / 3600000000 AS age_hours
FROM (SELECT DISTINCT server_id, server_name FROM tree) JOIN found ON start_id = server_id
