WITH runs AS (
  SELECT sync_id, any_value(server_id) AS server_id, any_value(started_at) AS started_at FROM sync_history GROUP BY sync_id
), plans AS (
  SELECT DISTINCT sync_id, server_id, planned_at FROM planned_syncs
), syncs AS (
  SELECT server_id, started_at, planned_at, (epoch_us(started_at) - epoch_us(planned_at)) / 60000000 AS gap
  FROM runs FULL JOIN plans USING (server_id, sync_id)
)
SELECT y.server_id, any_value(s.server_name) AS server_name, count(gap) AS planned_runs,
       count_if(planned_at IS NULL) AS unplanned_runs, count_if(started_at IS NULL) AS missed_runs,
       avg(gap) AS mean_gap, median(gap) AS median_gap, min(gap) AS min_gap, max(gap) AS max_gap,
       CASE WHEN count(DISTINCT planned_at) FILTER (gap IS NOT NULL) > 1
            THEN regr_slope(gap, (epoch_us(planned_at) - epoch_us(TIMESTAMPTZ '2023-10-01 00:00:00+00')) / 86400000000) END AS gap_growth
FROM syncs y LEFT JOIN (SELECT DISTINCT server_id, server_name FROM servers) s ON s.server_id = y.server_id
GROUP BY y.server_id
