WITH cur AS (
  SELECT computer_id, update_id, arg_max(state, epoch_us(changed_at) * 8 + state) AS state
  FROM install_states WHERE state BETWEEN 0 AND 6 GROUP BY ALL
), approved AS (SELECT DISTINCT update_id FROM approvals WHERE action = 'Install'),
needed AS (SELECT DISTINCT update_id FROM cur WHERE state IN (2, 3, 5, 6)),
recent AS (SELECT DISTINCT update_id FROM approvals WHERE created_at > TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 30 DAY),
files AS (SELECT u.update_id, u.is_declined, f.file_id, f.revision FROM updates u, unnest(u.files) t(f))
SELECT DISTINCT * FROM (
  SELECT 'decline_expired' AS reason, update_id AS object_id FROM updates WHERE is_expired AND NOT is_declined
  UNION ALL
  SELECT 'decline_superseded', update_id FROM updates
  WHERE is_superseded AND NOT is_declined AND update_id NOT IN (SELECT update_id FROM approved)
    AND update_id NOT IN (SELECT update_id FROM needed)
  UNION ALL
  SELECT 'obsolete_update', update_id FROM updates
  WHERE is_expired AND is_declined AND update_id NOT IN (SELECT update_id FROM recent)
  UNION ALL
  SELECT 'obsolete_computer', computer_id FROM computers
  WHERE last_sync IS NULL OR last_sync <= TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 30 DAY
  UNION ALL
  SELECT 'unneeded_file', file_id FROM files WHERE file_id IS NOT NULL AND file_id NOT IN (
    SELECT file_id FROM files WHERE file_id IS NOT NULL AND NOT is_declined AND update_id IN (SELECT update_id FROM approved))
  UNION ALL
  SELECT 'old_revision', f.update_id || ':' || CAST(f.revision AS VARCHAR) FROM files f
  WHERE f.revision < (SELECT max(revision) FROM files g WHERE g.update_id = f.update_id)
)
