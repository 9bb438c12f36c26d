WITH s AS (SELECT cluster_id, captured_at AS observed_at, command, body,
         CASE WHEN position('pgs:' IN body) > 0 THEN substr(body, position('pgs:' IN body) + 4) ELSE '' END AS txt
  FROM cluster_outputs WHERE command IN ('status', 'pg stat')), p AS (
  SELECT cluster_id, observed_at,
         regexp_extract_all(txt, '(?:^|\s)(\d+)\s+([a-z_]+(?:\+[a-z_]+)*)(?:[,;\r\n]|$)', 1) AS c, regexp_extract_all(txt, '(?:^|\s)(\d+)\s+([a-z_]+(?:\+[a-z_]+)*)(?:[,;\r\n]|$)', 2) AS st
  FROM s
)
SELECT cluster_id, observed_at,
       unnest(CASE WHEN len(st) = 0 THEN [NULL] ELSE st END) AS state,
       unnest(CASE WHEN len(c) = 0 THEN [NULL] ELSE list_transform(c, lambda x: CAST(x AS BIGINT)) END) AS pg_count
FROM p
