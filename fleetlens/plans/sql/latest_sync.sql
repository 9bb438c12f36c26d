WITH newest AS (
  SELECT server_id, arg_max(result, (started_at, sync_id)) AS result,
         arg_max(error_type, (started_at, sync_id)) AS error_type,
         arg_max(error_text, (started_at, sync_id)) AS error_text
  FROM sync_history GROUP BY server_id
)
SELECT s.server_name, s.is_auto, s.sync_time, s.last_sync, n.result,
       CASE WHEN n.result = 'Failed' THEN n.error_type END AS error_type,
       CASE WHEN n.result = 'Failed' THEN n.error_text END AS error_text
FROM servers s LEFT JOIN newest n ON n.server_id = s.server_id
