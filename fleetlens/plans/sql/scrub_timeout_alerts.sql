WITH req AS (SELECT DISTINCT cluster_id, pg_id, requested_at, old_stamp FROM scrub_requests),
q AS (SELECT cluster_id, pg_id, captured_at AS observed_at,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.state') END AS state,
         CASE WHEN json_valid(body) AND regexp_full_match(coalesce(json_extract_string(body, '$.info.stats.last_deep_scrub_stamp'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN CAST(try_strptime(split_part(json_extract_string(body, '$.info.stats.last_deep_scrub_stamp'), '.', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS last_deep_scrub
  FROM cluster_outputs WHERE command = 'pg query'),
answers AS (
  SELECT r.cluster_id, r.pg_id, r.requested_at, q.observed_at
  FROM req r JOIN q ON q.cluster_id = r.cluster_id AND q.pg_id = r.pg_id AND q.observed_at >= r.requested_at
  WHERE (contains(q.state, 'scrubbing+deep') OR (q.last_deep_scrub IS NOT NULL AND q.last_deep_scrub IS DISTINCT FROM r.old_stamp))
)
SELECT r.cluster_id, r.pg_id, r.requested_at, r.requested_at + INTERVAL 151 SECOND AS alert_at, min(a.observed_at) AS resolved_at
FROM req r LEFT JOIN answers a USING (cluster_id, pg_id, requested_at)
WHERE r.requested_at + INTERVAL 151 SECOND < (SELECT max(captured_at) FROM cluster_outputs)
GROUP BY r.cluster_id, r.pg_id, r.requested_at
HAVING min(a.observed_at) IS NULL OR min(a.observed_at) > r.requested_at + INTERVAL 151 SECOND
