WITH pgs AS (SELECT d.cluster_id, t[1] AS pg_id, t[12] AS state,
         CASE WHEN regexp_full_match(coalesce(t[25] || ' ' || t[26], ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN CAST(try_strptime(split_part(t[25] || ' ' || t[26], '.', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS last_deep_scrub
  FROM (SELECT cluster_id, captured_at, body, regexp_split_to_array(trim(body, E' \t\r\n'), '\s+') AS t
        FROM cluster_outputs WHERE command = 'pg dump pgs') d
  JOIN (SELECT cluster_id, max(captured_at) AS m FROM cluster_outputs WHERE command = 'pg dump pgs' GROUP BY cluster_id) l
    ON l.cluster_id = d.cluster_id AND l.m = d.captured_at
  WHERE regexp_matches(d.body, '^\d+\.[a-z0-9]+\s')), q AS (SELECT cluster_id, pg_id, captured_at AS observed_at,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.state') END AS state,
         CASE WHEN json_valid(body) AND regexp_full_match(coalesce(json_extract_string(body, '$.info.stats.last_deep_scrub_stamp'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN CAST(try_strptime(split_part(json_extract_string(body, '$.info.stats.last_deep_scrub_stamp'), '.', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS last_deep_scrub
  FROM cluster_outputs WHERE command = 'pg query'),
latest AS (
  SELECT cluster_id, pg_id, arg_max(last_deep_scrub, (observed_at, last_deep_scrub)) AS new_stamp
  FROM q WHERE last_deep_scrub IS NOT NULL GROUP BY cluster_id, pg_id
)
SELECT p.cluster_id, p.pg_id, p.last_deep_scrub AS old_stamp, l.new_stamp,
       CASE WHEN l.new_stamp IS NULL THEN NULL ELSE p.last_deep_scrub IS DISTINCT FROM l.new_stamp END AS changed
FROM pgs p LEFT JOIN latest l ON l.cluster_id = p.cluster_id AND l.pg_id = p.pg_id
