SELECT cluster_id, pg_id, captured_at AS observed_at,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.state') END AS state,
         CASE WHEN json_valid(body) AND regexp_full_match(coalesce(json_extract_string(body, '$.info.stats.last_deep_scrub_stamp'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN CAST(try_strptime(split_part(json_extract_string(body, '$.info.stats.last_deep_scrub_stamp'), '.', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS last_deep_scrub
  FROM cluster_outputs WHERE command = 'pg query'
