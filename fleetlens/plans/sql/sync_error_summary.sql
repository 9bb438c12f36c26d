WITH f AS (
  SELECT DISTINCT server_id, sync_id, started_at, error_type, error_text FROM sync_history WHERE result = 'Failed'
), l AS (
  SELECT *, nullif(regexp_replace(regexp_split_to_array(error_text, '\r\n|\r|\n')[1], '^\s+|\s+$', '', 'g'), '') AS first_line FROM f
)
SELECT error_type, first_line, count(*) AS failures, count(DISTINCT server_id) AS servers, max(started_at) AS last_seen
FROM l GROUP BY error_type, first_line
