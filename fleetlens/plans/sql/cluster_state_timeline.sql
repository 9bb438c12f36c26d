WITH s AS (SELECT cluster_id, captured_at AS observed_at, command, body,
         CASE WHEN position('pgs:' IN body) > 0 THEN substr(body, position('pgs:' IN body) + 4) ELSE '' END AS txt
  FROM cluster_outputs WHERE command IN ('status', 'pg stat')), w AS (
  SELECT cluster_id, to_timestamp(CAST(floor(epoch(observed_at) / 600) * 600 AS BIGINT)) AS window_start,
         arg_max(txt, (observed_at, command = 'status', body)) AS txt
  FROM s GROUP BY ALL
), p AS (
  SELECT cluster_id, window_start, list_zip(regexp_extract_all(txt, '(?:^|\s)(\d+)\s+([a-z_]+(?:\+[a-z_]+)*)(?:[,;\r\n]|$)', 1), regexp_extract_all(txt, '(?:^|\s)(\d+)\s+([a-z_]+(?:\+[a-z_]+)*)(?:[,;\r\n]|$)', 2)) AS z FROM w
)
SELECT cluster_id, window_start,
  CAST(coalesce(list_sum(list_transform(list_filter(z, lambda x: x[2] = 'active+clean'), lambda x: CAST(x[1] AS BIGINT))), 0) AS BIGINT) AS clean,
  CAST(coalesce(list_sum(list_transform(list_filter(z, lambda x: contains(x[2], 'scrubbing+deep')), lambda x: CAST(x[1] AS BIGINT))), 0) AS BIGINT) AS deep_scrubbing,
  CAST(coalesce(list_sum(list_transform(list_filter(z, lambda x: x[2] <> 'active+clean' AND NOT contains(x[2], 'scrubbing+deep')), lambda x: CAST(x[1] AS BIGINT))), 0) AS BIGINT) AS other,
  len(z) = 0 AS error_snapshot
FROM p
