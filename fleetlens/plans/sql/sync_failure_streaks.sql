WITH runs AS (SELECT DISTINCT server_id, sync_id, started_at, finished_at, result FROM sync_history),
o AS (
  SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY started_at, sync_id) AS rn,
         row_number() OVER (PARTITION BY server_id ORDER BY started_at, sync_id)
          - row_number() OVER (PARTITION BY server_id, result = 'Failed' ORDER BY started_at, sync_id) AS grp
  FROM runs
), streaks AS (
  SELECT server_id, grp, count(*) AS n, max(rn) AS end_rn FROM o WHERE result = 'Failed' GROUP BY server_id, grp
), last AS (SELECT server_id, max(rn) AS last_rn FROM o GROUP BY server_id)
SELECT s.server_name,
       CAST(coalesce((SELECT n FROM streaks t WHERE t.server_id = s.server_id AND t.end_rn = l.last_rn), 0) AS INTEGER) AS current_streak,
       CAST(coalesce((SELECT max(n) FROM streaks t WHERE t.server_id = s.server_id), 0) AS INTEGER) AS longest_streak,
       (SELECT max(started_at) FROM runs r WHERE r.server_id = s.server_id AND r.result = 'Failed') AS last_failure_at
FROM servers s LEFT JOIN last l ON l.server_id = s.server_id
