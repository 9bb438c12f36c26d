WITH runs AS (SELECT DISTINCT server_id, sync_id, started_at, finished_at, result FROM sync_history),
o AS (
  SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY started_at, sync_id)
          - row_number() OVER (PARTITION BY server_id, result = 'Failed' ORDER BY started_at, sync_id) AS grp
  FROM runs
), streaks AS (
  SELECT server_id, max(n) AS longest FROM (
    SELECT server_id, grp, count(*) AS n FROM o WHERE result = 'Failed' GROUP BY server_id, grp) GROUP BY server_id
)
SELECT r.server_id, s.server_name, count(*) AS runs,
       count(*) FILTER (WHERE r.result = 'Succeeded') AS succeeded,
       count(*) FILTER (WHERE r.result = 'Failed') AS failed,
       count(*) FILTER (WHERE r.result = 'Canceled') AS canceled,
       (count(*) FILTER (WHERE r.result = 'Failed')) / count(*) AS failure_rate,
       max(r.started_at) FILTER (WHERE r.result = 'Succeeded') AS last_success_at,
       CAST(coalesce(max(st.longest), 0) AS INTEGER) AS longest_failure_streak
FROM runs r LEFT JOIN servers s ON s.server_id = r.server_id LEFT JOIN streaks st ON st.server_id = r.server_id
GROUP BY r.server_id, s.server_name
