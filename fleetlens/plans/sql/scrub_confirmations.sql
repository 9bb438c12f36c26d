WITH req AS (SELECT DISTINCT cluster_id, pg_id, requested_at, old_stamp FROM scrub_requests),
q AS (SELECT cluster_id, pg_id, captured_at AS observed_at,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.state') END AS state,
         CASE WHEN json_valid(body) AND regexp_full_match(coalesce(json_extract_string(body, '$.info.stats.last_deep_scrub_stamp'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN CAST(try_strptime(split_part(json_extract_string(body, '$.info.stats.last_deep_scrub_stamp'), '.', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS last_deep_scrub
  FROM cluster_outputs WHERE command = 'pg query'),
hits AS (
  SELECT r.cluster_id, r.pg_id, r.requested_at, q.observed_at,
         CASE WHEN contains(q.state, 'scrubbing+deep') THEN 0
              WHEN q.last_deep_scrub IS NOT NULL AND q.last_deep_scrub IS DISTINCT FROM r.old_stamp THEN 1 END AS v
  FROM req r JOIN q ON q.cluster_id = r.cluster_id AND q.pg_id = r.pg_id
   AND q.observed_at BETWEEN r.requested_at AND r.requested_at + INTERVAL 151 SECOND
), first AS (
  SELECT cluster_id, pg_id, requested_at, arg_min(v, (observed_at, v)) AS v FROM hits WHERE v IS NOT NULL
  GROUP BY cluster_id, pg_id, requested_at
)
SELECT r.cluster_id, r.pg_id, r.requested_at,
       CASE f.v WHEN 0 THEN 'started' WHEN 1 THEN 'completed' ELSE 'timed_out' END AS outcome
FROM req r LEFT JOIN first f ON f.cluster_id = r.cluster_id AND f.pg_id = r.pg_id AND f.requested_at = r.requested_at
