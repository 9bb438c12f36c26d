WITH runs AS (SELECT DISTINCT server_id, sync_id, started_at, finished_at, result FROM sync_history)
SELECT s.server_name, r.result, count(*) AS runs,
       avg((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 60000000.0) AS avg_minutes,
       max((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 60000000.0) AS max_minutes
FROM runs r LEFT JOIN servers s ON s.server_id = r.server_id
WHERE r.finished_at IS NOT NULL AND r.finished_at >= r.started_at
GROUP BY s.server_name, r.result
